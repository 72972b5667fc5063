"""Quality classifier by compression.

One zstandard dictionary is trained on good labelled texts and one on bad
ones.  A text that resembles the good texts compresses better with the good
dictionary, so the difference of the two compressed sizes, divided by the
text's length, tells the classes apart.  A logistic curve, fitted on labelled
texts that neither dictionary has seen, turns the difference into the
probability that a text is good.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import fold_of, labelled_texts, read_table, trained_dictionary

SAMPLE_ROWS = 12_000  # labelled texts the model is fitted on, at most
LEAST_GOOD = 200  # good texts for the dictionary, however few bad ones there are
LEVEL = 3
KEEP_FROM = 0.3


@dataclass(frozen=True)
class CompressionModel:
    """Two raw dictionaries and the weights of the logistic curve."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def differences(texts: list[bytes], bad: bytes, good: bytes) -> np.ndarray:
    """Per text: the constant 1, the size difference per byte and per compressed byte."""
    by_bad, by_good = _compressor(bad), _compressor(good)
    sizes = np.array([(len(by_bad.compress(t)), len(by_good.compress(t)), len(t)) for t in texts], float).reshape(-1, 3)
    gap = sizes[:, 0] - sizes[:, 1]
    return np.column_stack([np.ones(len(gap)), 10 * gap / (sizes[:, 2] + 16), 10 * gap / sizes[:, :2].sum(axis=1)])


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 50) -> np.ndarray:
    """Penalized logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> CompressionModel:
    """Fit on at most ``sample_rows`` labelled texts for which ``learn`` holds.

    Every second text of a class trains its dictionary, the others the curve.
    Good texts are many, so their dictionary is trained on at most as many as
    there are bad ones (``LEAST_GOOD`` at least), for two dictionaries of like
    coverage.  With too few texts to train on, the texts themselves serve as
    the dictionary.
    Without labels of both classes every text scores the share of good ones
    (one half without any label).
    """
    found = labelled_texts(docs, labels, "quality", learn, sample_rows).toPandas()
    texts = [t.encode("utf-8", "replace") for t in found["text"]]
    order = sorted(range(len(texts)), key=lambda i: (zlib.crc32(texts[i]), texts[i]))
    texts, y = [texts[i] for i in order], found["label"].to_numpy(dtype=float)[order]
    bad, good = ([t for t, v in zip(texts, y) if v == k] for k in (0, 1))
    if not bad or not good:
        share = (len(good) + 1) / (len(texts) + 2)
        return CompressionModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    most = max(LEAST_GOOD, len(bad))  # dictionaries of like amounts of text
    learned = trained_dictionary(bad[::2]), trained_dictionary(good[::2][:most])
    rest = bad[1::2] + good[1::2]
    x = differences(rest, *learned)
    y = np.r_[np.zeros(len(bad[1::2])), np.ones(len(good[1::2]))]
    return CompressionModel(*learned, tuple(_logistic(x, y).tolist()))


def scorer(model: CompressionModel):
    """A column function: probability that a text is good (null: the empty text)."""

    @F.pandas_udf("double")
    def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = differences([(t or "").encode("utf-8", "replace") for t in texts], model.bad, model.good)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))

    return quality_score


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of the fit."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    score = scorer(fit(docs, labels, fold_of("doc_id", 5) != 0))
    return (docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), score("text").alias("score"))
            .select("*", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose quality score reaches ``KEEP_FROM``, columns unchanged."""
    score = scorer(fit(docs, read_table(spark, root, "labels"), fold_of("doc_id", 5) != 0))
    return docs.filter(score("text") >= KEEP_FROM)
