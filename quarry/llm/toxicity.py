"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk of a classifier is
estimated from toxic examples and unlabelled texts alone.  Unlabelled text is
a mix of both classes, so the toxic examples' share of the negative loss,
weighted with the class prior, is taken out of it; when that difference falls
below zero the classifier has begun to memorize, and the step is taken
backwards.  Such steps raise every score, so the intercept is set last, on
unlabelled texts that the weights haven't seen: their mean score is the prior.

Features are the first letters of words (four, five and six bytes, and the
first eight), A-Z lower-cased, hashed into buckets; each counts once per text.
Of words of more than eight bytes the six and the eight bytes from every
character on are features as well, so parts of compounds and texts in scripts
without blanks count as words do.  Punctuation beyond ASCII ends a word too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import fold_of, labelled_texts, read_table, slices_of
from quarry.session import staged

SAMPLE_ROWS = 8_000  # toxic and unlabelled texts the model is fitted on, at most, each
BITS = 20
FEATURES = 4_096
EVIDENCE = 5.0
DROP_FROM = 0.3

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FIRST = np.ones(256, dtype=bool)  # bytes that begin a character
_FIRST[128:192] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# Leading bytes and length of characters that are punctuation: Latin-1, general, and Chinese and Japanese.
_PUNCTUATION = ((0xC2, None, 2), (0xE2, 0x80, 3), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature bucket of everything read: four rows a word start, two a place inside."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b" ".join([*data, b" " * 8]), dtype=np.uint8)
    letter = _LETTER[joined]
    for first, second, size in _PUNCTUATION:
        found = np.flatnonzero(joined == first)
        found = found if second is None else found[joined[found + 1] == second]
        for place in range(size):
            letter[found + place] = False
    edge = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    long = ends - starts > 8
    inside = ends[long] - starts[long] - 4  # places after the first with four bytes left
    begin = np.repeat(starts[long] + 1 - (np.cumsum(inside) - inside), inside) + np.arange(inside.sum())
    whole = _FIRST[joined[begin]]
    words = len(starts)
    starts, ends = np.r_[starts, begin[whole]], np.r_[ends, np.repeat(ends[long], inside)[whole]]
    owner = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, side="right")
    word = np.lib.stride_tricks.sliding_window_view(_FOLD[joined], 8)[starts].copy().view("<u8").ravel()
    length = np.minimum(ends - starts, 8)
    owners, keys = [], []
    for k, places in ((4, words), (5, words), (6, len(word)), (8, len(word))):
        owners.append(owner[:places])
        key = (word[:places] & _MASKS[np.minimum(length[:places], k)]) + np.uint64(k)
        keys.append(((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(keys)


@dataclass(frozen=True)
class LinearModel:
    """Buckets that matter, their weights and the intercept."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[self.chosen] = self.weights
        out = []
        for run in slices_of([t or "" for t in texts], 1_000_000):
            owner, bucket = buckets(run)
            counts = table[bucket] != 0
            pairs = np.unique(owner[counts] << BITS | bucket[counts])
            total = np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], minlength=len(run))
            out.append(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def informative(in_p: np.ndarray, in_u: np.ndarray, n_p: int, n_u: int) -> np.ndarray:
    """Positions that toxic texts hold far more often than unlabelled text explains.

    ``in_p`` and ``in_u`` count the toxic and the unlabelled texts that hold a
    bucket.  The measure is the log-likelihood ratio; at most ``FEATURES`` are
    chosen.  They only ever speak for toxicity, so a long text can't talk its
    way out of it.
    """
    expected = n_p * (in_u + 0.5) / n_u
    evidence = np.where(in_p > expected, in_p * np.log(np.maximum(in_p, 1) / expected) - in_p + expected, 0)
    chosen = np.sort(np.argsort(-evidence, kind="stable")[:FEATURES])
    return chosen[evidence[chosen] > EVIDENCE]


def intercept(totals: np.ndarray, prior: float) -> float:
    """The intercept at which texts with these weight totals have ``prior`` as mean score."""
    low, high = -30.0 - float(totals.max(initial=0)), 30.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (1 / (1 + np.exp(-np.clip(totals + middle, -30, 30)))).mean()
        low, high = (low, middle) if mean > prior else (middle, high)
    return low


def fit_non_negative(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                     steps: int = 400, rate: float = 0.05, penalty: float = 1e-4) -> LinearModel:
    """Minimize the non-negative risk by gradient steps with Adam's scaling.

    ``positive`` and ``unlabelled`` hold the distinct buckets of each text.
    Every fifth unlabelled text is kept for the intercept.
    """
    size = 1 << BITS
    chosen = informative(*(np.bincount(np.concatenate(part), minlength=size) for part in (positive, unlabelled)),
                         len(positive), len(unlabelled))
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))

    def sparse(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        column = place[np.concatenate(found)]
        return row[column >= 0], column[column >= 0], len(found)

    apart = unlabelled[::5] if len(unlabelled) >= 50 else unlabelled
    data = sparse(positive), sparse([u for i, u in enumerate(unlabelled) if i % 5 or apart is unlabelled])
    w, b = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):
        (rp, cp, n_p), (ru, cu, n_u) = data
        prob_p = 1 / (1 + np.exp(-(np.bincount(rp, w[cp], minlength=n_p) + b)))
        prob_u = 1 / (1 + np.exp(-(np.bincount(ru, w[cu], minlength=n_u) + b)))

        def slope(row: np.ndarray, column: np.ndarray, by_text: np.ndarray) -> np.ndarray:
            return np.append(np.bincount(column, by_text[row], minlength=len(w)), by_text.sum())

        # derivatives of log-loss: for class 1 p - 1, for class 0 p
        gain = prior * slope(rp, cp, (prob_p - 1) / n_p)
        rest = slope(ru, cu, prob_u / n_u) - prior * slope(rp, cp, prob_p / n_p)
        negative_risk = -np.log1p(-np.minimum(prob_u, 1 - 1e-12)).mean() + prior * np.log1p(
            -np.minimum(prob_p, 1 - 1e-12)).mean()
        grad = gain + rest if negative_risk >= 0 else -rest
        grad[:-1] += penalty * w
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        step = rate * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        w, b = np.maximum(w - step[:-1], 0), b - step[-1]
    row, column, texts = sparse(apart)
    return LinearModel(chosen, w.astype(np.float32), intercept(np.bincount(row, w[column], minlength=texts), prior))


def fit(docs: DataFrame, labels: DataFrame, learn: Column, prior: float | None = None,
        sample_rows: int = SAMPLE_ROWS) -> LinearModel:
    """Fit on at most ``sample_rows`` toxic texts and as many unlabelled ones.

    Only documents for which ``learn`` holds take part.  Unlabelled texts are
    drawn from all of them, whatever their label.  ``prior`` is the share of
    toxic documents; by default it is the share among labelled ones.  Without
    a toxic example every text scores the prior.
    """
    known = labels.filter(learn & F.col("toxic").isNotNull())
    toxic, total = known.agg(F.sum("toxic"), F.count("toxic")).first()
    prior = prior if prior is not None else min(0.9, ((toxic or 0) + 0.5) / (total + 1))
    confirmed = labelled_texts(docs, known.filter("toxic = 1"), "toxic", learn, sample_rows)
    count = docs.select("doc_id").filter(learn).count()
    share = min(1.0, 0.95 * sample_rows / max(count, 1))
    drawn = docs.filter(learn & F.col("text").isNotNull() & (
        F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 30)) < int(share * (1 << 30))))

    @F.pandas_udf("array<int>")
    def distinct_buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(buckets([t])[1]).astype(np.int32) for t in texts])

    texts = staged(confirmed.select("text", F.lit(True).alias("toxic"))
                   .unionByName(drawn.select("text", F.lit(False).alias("toxic")))
                   .select("toxic", distinct_buckets("text").alias("buckets")), "buckets")
    n_p, n_u = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_p or not n_u:
        return LinearModel(np.zeros(0, int), np.zeros(0, np.float32), float(np.log(prior / (1 - prior))))
    # at most one row for each of the 2 ** BITS buckets, then the chosen buckets of each text
    held = (texts.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket")
            .agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u"))
            .filter("p > 0").orderBy("bucket").toPandas())
    wanted = held["bucket"].to_numpy()[informative(held["p"].to_numpy(), held["u"].to_numpy(), n_p, n_u)]

    @F.pandas_udf("binary")
    def chosen_buckets(found: pd.Series) -> pd.Series:
        return pd.Series([np.intersect1d(b, wanted).astype(np.int32).tobytes() for b in found])

    rows = texts.select("toxic", chosen_buckets("buckets").alias("b")).toPandas().sort_values("b")
    found = [[np.frombuffer(b, dtype=np.int32) for b in rows["b"][rows["toxic"] == side]] for side in (True, False)]
    return fit_non_negative(*found, prior)


def scorer(model: LinearModel):
    """A column function: probability that a text is toxic (null: the empty text)."""

    @F.pandas_udf("double")
    def toxicity_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(list(texts)))

    return toxicity_score


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of the fit."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    score = scorer(fit(docs, labels, fold_of("doc_id", 4) != 2))
    return (docs.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), score("text").alias("score"))
            .select("*", (F.col("score") >= DROP_FROM).cast("int").alias("predicted")))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose toxicity score is below ``DROP_FROM``, columns unchanged."""
    score = scorer(fit(docs, read_table(spark, root, "labels"), fold_of("doc_id", 4) != 2))
    return docs.filter(score("text") < DROP_FROM)
