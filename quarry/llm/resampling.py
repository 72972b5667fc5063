"""Importance resampling towards a target distribution of text.

Documents are drawn in proportion to how much likelier their word runs are in
the target texts than in the raw ones.  Runs are counted in hashed buckets: a
bucket is the CRC-32 of the run's words joined by blanks.

Words are looked up in an Aho-Corasick automaton that holds each word between
blanks, with its checksum and length as payload.  One scan emits the payloads
of a block of texts; the checksum of a longer run is composed from those of
its neighbours, so no run is ever put together as text.  Each task teaches its
automaton the words that repeat in what it reads; the others are hashed on
their own, so the buckets don't depend on what the automaton knows.

Null and empty texts have no words, weigh 0 and are never drawn.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import plain_words, read_table, slices_of
from quarry.operators.order import running_total
from quarry.session import staged

BUCKETS = 10_000
DICTIONARY_WORDS = 100_000  # words an automaton learns at most
_HIT = np.dtype([("end", np.int64), ("payload", np.int64)])


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _zero_tables() -> list[np.ndarray]:
    """For each k, what 2^k zero bytes do to a CRC-32, as tables over its four bytes."""
    step = np.zeros(256, dtype=np.uint32)
    for byte in range(256):
        step[byte ^ 255] = zlib.crc32(bytes([byte])) ^ 0xFF000000
    single = np.arange(256, dtype=np.uint32)
    tables = [np.stack([step[(single << 8 * j) & 255] ^ (single << 8 * j >> 8) for j in range(4)])]
    for _ in range(31):
        tables.append(np.stack([_apply(tables[-1], row) for row in tables[-1]]))
    return tables


ZEROS = _zero_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings, one after the other, from the checksum of each."""
    left = left.astype(np.uint32)
    for bit in range(int(right_length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(right_length >> bit & 1)
        left[rows] = _apply(ZEROS[bit], left[rows])
    return left ^ right.astype(np.uint32)


class WordDictionary:
    """Checksums of words, kept for those that repeat."""

    def __init__(self) -> None:
        self.automaton = ahocorasick.Automaton()

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and CRC-32 of each word; ``data`` begins and ends with a blank."""
        edges = np.flatnonzero(np.diff(np.frombuffer(data, dtype=np.uint8) != 32))
        starts, length = edges[::2] + 1, edges[1::2] - edges[::2]
        crc, known = np.zeros(len(starts), dtype=np.uint32), np.zeros(len(starts), dtype=bool)
        if len(self.automaton):
            hits = np.fromiter(self.automaton.iter(data.decode("latin-1")), dtype=_HIT)
            word = np.searchsorted(starts, hits["end"] - (hits["payload"] >> 32))
            crc[word], known[word] = hits["payload"] & 0xFFFFFFFF, True
        rest = np.flatnonzero(~known)
        words = [data[s:s + n] for s, n in zip(starts[rest].tolist(), length[rest].tolist())]
        times = Counter(words)
        found = {w: zlib.crc32(w) for w in times}
        crc[rest] = np.fromiter(map(found.__getitem__, words), dtype=np.uint32, count=len(words))
        room = DICTIONARY_WORDS - len(self.automaton)
        new = [w for w, n in times.most_common(max(room, 0)) if n > 1]
        if new:
            for w in new:
                self.automaton.add_word(f" {w.decode('latin-1')} ", len(w) << 32 | found[w])
            self.automaton.make_automaton()
        return starts, length, crc


def feature_buckets(texts: list[str | None], longest: int, buckets: int,
                    words: WordDictionary) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: their number, the word count of each, and text and bucket of every run."""
    for run in slices_of([t or "" for t in texts], 1_000_000):
        data = [plain_words(t) for t in run]
        starts, length, crc = words.scan(b" " + b" ".join(data) + b" ")
        owner = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts - 1, side="right")
        owners, found, so_far = [owner], [crc], crc
        for n in range(1, longest):
            so_far, after = so_far[:-1], slice(n, None)
            blank = joined_crc(so_far, np.full(len(so_far), zlib.crc32(b" ")), np.ones(len(so_far), dtype=np.int64))
            so_far = joined_crc(blank, crc[after], length[after])
            whole = owner[:len(so_far)] == owner[after]
            owners.append(owner[:len(so_far)][whole])
            found.append(so_far[whole])
        yield (len(run), np.bincount(owner, minlength=len(run)), np.concatenate(owners),
               np.concatenate(found).astype(np.int64) % buckets)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, total = WordDictionary(), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, _, found in feature_buckets(list(batch["text"]), longest, buckets, words):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():  # one row for each bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in target and raw text, one added to each count."""
    raw_total, target_total = int(raw.sum()) + len(raw), int(target.sum()) + len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * raw_total / ((s + 1) * target_total)))
                     for s, t in zip(raw.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, without replacement.

    A document's score is its weight, the sum of its runs' gains, plus Gumbel
    noise from a hash of its id; the highest scores are drawn, which makes the
    chance of a draw grow with exp(weight / 1000).  Every document comes back,
    with ``rank`` null where it was not drawn.  Equal scores go to the smaller
    id, a null id first; rows that repeat an id take part one by one.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordDictionary()
        for texts in batches:
            parts = [(n_words, np.bincount(owner, minlength=n), np.bincount(owner, gains[found], minlength=n))
                     for n, n_words, owner, found in feature_buckets(list(texts), longest, buckets, words)]
            columns = (np.concatenate(c).astype(np.int64) for c in zip(*parts)) if parts else [[]] * 3
            yield pd.DataFrame(dict(zip(("n_words", "n_features", "weight"), columns)))

    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = staged(docs.select("doc_id", weigh("text").alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + noise).alias("score")), "weights")
    takes_part = F.col("n_words") >= least_words
    draws = scored.filter(takes_part).count() * percent // 100
    ranked = running_total(scored.withColumn("one", F.lit(1).cast("long")),
                           [~takes_part, -F.col("score"), F.col("doc_id")], "one", "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(takes_part & (F.col("rank") <= draws), F.col("rank")).alias("rank"), "n_words")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
