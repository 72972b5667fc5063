"""Removal of passages that occur more than once, by suffix sorting.

A byte goes if some string of a given length that covers it also starts
anywhere else in the corpus, the same document included.  Matches never cross
documents.

Sorting every suffix of a corpus would move each byte hundreds of times, so
only promising ones are sorted.  Any string of that length holds an anchor: the
position whose first bytes, a quarter to a third of the length, have the
smallest hash of a window, and equal strings hold equal anchors.  Anchors whose
bytes occur once are dropped.  For the others the text to the right, and the
reversed text to the left, are sorted as suffixes; the lengths that neighbours
share then tell, for every start before the anchor, whether the string there
occurs twice.

Spark first merges anchors whose surroundings are equal, so a passage that
stands in a third of all documents is sorted once.  An anchor that still has
many different surroundings is split: starts at a like distance before it
are compared only where the bytes that their strings must share are equal.

Documents with equal texts are handled as one text that occurs several times.
Null counts as the empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import UNSPACED, read_table
from quarry.session import staged
from quarry.llm.suffix_sort import deep_shallow_sort

LENGTH = 400
PASSAGE_WORDS = 51
PASSAGE_LENGTH = 96  # 51 words and the blanks between them are 101 bytes or more
BUCKET_ROWS = 20_000
SPLITS = 8  # groups of distances into which a crowded anchor is split
_WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")  # a character counts as a word where no blanks are written


def gram_of(length: int) -> int:
    """Bytes hashed for an anchor: the largest power of two within a third of ``length``."""
    return 1 << ((length // 3).bit_length() - 1)


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors: the smallest hashes of each
    ``length - gram_of(length) + 1`` consecutive ones."""
    gram = gram_of(length)
    if len(data) < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    h = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x1234567)
    h ^= h >> np.uint64(29)
    step = 1
    while step < gram:  # hashes of twice as many bytes from two halves
        h = (h[:-step] * np.uint64(0xBF58476D1CE4E5B9)) + (h[step:] ^ (h[step:] >> np.uint64(31)))
        h ^= h >> np.uint64(32)
        step *= 2
    low, step, width = h, 1, length - gram + 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:len(h) - width + 1], low[width - step:width - step + len(h) - width + 1])
    # a position is an anchor if the largest of the minima of all windows around it is its own hash
    edge = np.zeros(width - 1, dtype=np.uint64)
    high, step = np.concatenate([edge, low, edge]), 1
    while 2 * step <= width:
        high = np.maximum(high[:-step], high[step:])
        step *= 2
    high = np.maximum(high[:len(h)], high[width - step:width - step + len(h)])
    at = np.flatnonzero(high == h)
    return at, h[at].view(np.int64)


def repeated_starts(group: np.ndarray, left: np.ndarray, right: np.ndarray, left_size: np.ndarray,
                    right_size: np.ndarray, twice: np.ndarray, nearest: np.ndarray, furthest: np.ndarray) -> np.ndarray:
    """For each anchor and each distance before it, whether the string that
    starts there occurs twice (a row of flags for each anchor).

    ``left`` is reversed; sizes say how much of either side is text; ``twice``
    tells whether this very surrounding occurs more than once.  Only distances
    from ``nearest`` to ``furthest`` are looked at.
    """
    n, side = left.shape
    flags = np.zeros((n, side + 1), dtype=bool)
    if not n:
        return flags
    (by_left, same_left), (by_right, same_right) = (deep_shallow_sort(group, text) for text in (left, right))
    reach = np.zeros((2, n), dtype=np.int64)
    for k, (order, same) in enumerate(((by_left, same_left), (by_right, same_right))):
        reach[k, order] = np.maximum(same, np.r_[same[1:], -1])
    worth = twice | ((reach.min(axis=0) >= 0) & (reach.sum(axis=0) >= side))
    for before in range(side + 1):
        fits = (worth & (left_size >= before) & (right_size >= side - before)
                & (nearest <= before) & (before <= furthest))
        if not fits.any():
            continue
        a, b = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
        a[by_left] = np.cumsum(same_left < before)
        b[by_right] = np.cumsum(same_right < side - before)
        rows = np.flatnonzero(fits)
        _, at, count = np.unique(a[rows] * (n + 1) + b[rows], return_inverse=True, return_counts=True)
        flags[rows, before] = (count[at] > 1) | twice[rows]
    return flags


def _merged(starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """Union of intervals, in order: those that overlap or touch become one."""
    out = []
    for first, last in zip(starts, stops):
        order = np.argsort(first, kind="stable")
        first, reach = first[order], np.maximum.accumulate(last[order])
        new = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]])
        out.append((first[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]))
    return pd.DataFrame(out, columns=["starts", "stops"])


def _sides(data: bytes, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The text on both sides of each anchor, the left one reversed, padded to one size."""
    gram = gram_of(length)
    side = length - gram
    padded = np.frombuffer(b"\0" * side + data + b"\0" * side, dtype=np.uint8)
    pieces = np.lib.stride_tricks.sliding_window_view(padded, side)
    return pieces[at][:, ::-1], pieces[at + gram + side]


def _long_enough(passage: bytes, words: int) -> bool:
    """Whether a passage has ``LENGTH`` bytes or ``words`` words."""
    return len(passage) >= LENGTH or len(_WORD.findall(passage.decode("utf-8", "ignore"))) >= words


def _gathered(frames: Iterator[pd.DataFrame], rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """Small tables put together to about ``rows`` rows."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def _repeated_runs(kinds: DataFrame, side: int) -> DataFrame:
    """Distances ``low`` to ``high`` before an anchor at which repeated strings start, per kind of surrounding."""
    crowded = staged(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("crowded")).filter(
        F.col("crowded") > BUCKET_ROWS), "crowded")
    cuts = [i * side // SPLITS for i in range(SPLITS + 1)]
    # strings that start ``low`` to ``high`` before an anchor share this much on either side
    pieces = F.array(*[F.when((F.col("left_size") >= low) & (F.col("right_size") >= side - high), F.struct(
        F.xxhash64("gram", F.lit(low), F.substring("left", 1, low), F.substring("right", 1, side - high)).alias("id"),
        F.lit(low).alias("nearest"), F.lit(high).alias("furthest"))) for low, high in zip(cuts, cuts[1:])])
    whole = F.array(F.struct(F.col("gram").alias("id"), F.lit(0).alias("nearest"), F.lit(side).alias("furthest")))
    dealt = kinds.join(crowded, "gram", "left").withColumn("part", F.explode(
        F.when(F.col("crowded").isNotNull(), F.array_compact(pieces)).otherwise(whole))).select("*", "part.*").drop("part", "crowded")

    def runs(part: pd.DataFrame) -> pd.DataFrame:
        sides = [np.frombuffer(b"".join(part[c]), dtype=np.uint8).reshape(-1, side) for c in ("left", "right")]
        flags = repeated_starts(part["id"].to_numpy(), *sides, *(
            part[c].to_numpy() for c in ("left_size", "right_size", "twice", "nearest", "furthest")))
        row, low = np.nonzero(np.diff(flags, axis=1, prepend=False) & flags)
        _, high = np.nonzero(np.diff(flags, axis=1, append=False) & flags)
        return part[["gram", "kind"]].iloc[row].assign(low=low, high=high)

    split = crowded.agg(F.sum("crowded")).first()[0] or 0
    buckets = 1 + (kinds.count() + (SPLITS - 1) * split) // BUCKET_ROWS
    return dealt.groupBy(F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")).applyInPandas(
        runs, "gram long, kind long, low int, high int")


def repeated_passages(docs: DataFrame, length: int = LENGTH, words: int = 0, readable: bool = False) -> DataFrame:
    """Find what is to go: repeated strings of ``length`` bytes.

    ``length`` less ``gram_of(length)`` is a multiple of eight.  Where repeated
    strings overlap or touch they are one passage; one that has fewer than
    ``words`` words and fewer than ``LENGTH`` bytes stays.  With ``readable``,
    characters of which only a part is left go as well.

    Returns one row per document: ``row`` (all its columns), ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes (null if
    nothing goes).
    """
    side = length - gram_of(length)  # text looked at on either side of an anchor
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.substring(F.unhex(F.sha2(data, 256)), 1, 16)  # tells texts apart
    long_ones = docs.select("doc_id", key.alias("key"), F.octet_length(data).alias("n_bytes"), data.alias("data")).filter(
        F.col("n_bytes") >= length)
    texts = staged(long_ones.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"),
                                                F.max("n_bytes").alias("n_bytes")), "texts")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(name: bytes, raw: bytes) -> pd.DataFrame:
            at, gram = anchors(raw, length)
            return pd.DataFrame({"gram": gram, "key": name, "at": at})

        yield from _gathered(one(*row) for batch in batches for row in zip(batch["key"], batch["data"]))

    found = staged(long_ones.select("key", "data").mapInPandas(find, "gram long, key binary, at int"), "anchors")
    place = F.xxhash64("key", "at")  # as a number, which hashes and shuffles well
    often = staged(found.groupBy("gram").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                   .filter("a <> b").select("gram"), "often")
    hits = found.join(often, "gram").groupBy("key").agg(F.collect_set(F.struct("at", "gram")).alias("hits"))
    wanted = staged(texts.select("key", "first").join(hits, "key"), "hits")

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def some(name: bytes, raw: bytes, at: np.ndarray, gram: np.ndarray) -> pd.DataFrame:
            left, right = (text.tobytes() for text in _sides(raw, at, length))
            edges = range(0, side * len(at), side)
            return pd.DataFrame({
                "gram": gram, "key": name, "at": at, "left": [left[i:i + side] for i in edges],
                "right": [right[i:i + side] for i in edges], "left_size": np.minimum(at, side),
                "right_size": np.minimum(len(raw) - at - length + side, side)})

        yield from _gathered(some(name, raw, at[i:i + 10_000], gram[i:i + 10_000]) for batch in batches
                             for name, raw, at, gram in batch.drop_duplicates("key").itertuples(index=False)
                             for i in range(0, len(at), 10_000))

    around = staged(long_ones.join(wanted, "key").filter("doc_id <=> first").select("key", "data", "hits.at", "hits.gram")
                    .mapInPandas(surroundings, "gram long, key binary, at int, left binary, right binary, "
                                               "left_size int, right_size int")
                    .withColumn("kind", F.xxhash64("left", "right", "left_size", "right_size")), "around")
    kinds = staged(around.groupBy("gram", "kind").agg(
        (F.min(place) != F.max(place)).alias("twice"),
        *[F.first(c).alias(c) for c in ("left", "right", "left_size", "right_size")]), "kinds")
    runs = staged(_repeated_runs(kinds, side), "runs")
    spans = around.select("gram", "kind", "key", "at").join(runs, ["gram", "kind"]).select(
        "key", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("stop"))
    copied = texts.filter("copies > 1").select("key", F.lit(0).alias("start"), F.col("n_bytes").alias("stop"))
    merged = F.pandas_udf(_merged, "starts array<int>, stops array<int>")
    gone = staged(spans.union(copied).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).select(
        "key", merged("spans.start", "spans.stop").alias("spans")), "gone")  # small, so that texts may stay where they are

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(data: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for raw, first, last in zip(data, starts, stops):
            spans = [] if raw is None else [(a, b) for a, b in zip(first, last) if _long_enough(raw[a:b], words)]
            if not spans:
                out.append((0, 0, None))
                continue
            edges = [0, *(edge for span in spans for edge in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            if readable:
                kept = kept.decode("utf-8", "ignore").encode()
            out.append((len(raw) - len(kept), len(spans), kept))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.octet_length(data).cast("long").alias("n_bytes"))
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    once = cut.asNondeterministic()  # else a filter on the result would cut every text a second time
    return rows.join(gone, "key", "left").select("row", "n_bytes", once(
        F.when(F.col("spans").isNotNull(), text), "spans.starts", "spans.stops").alias("cut")).select("row", "n_bytes", "cut.*")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to passages that occur elsewhere."""
    found = repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    left = F.coalesce("kept", F.coalesce("row.text", F.lit("")).cast("binary"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(left, 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without their repeated passages of over 50 words, columns unchanged.

    Characters cut in half go as well.  ``n_chars`` is brought up to date;
    documents of which nothing is left are dropped.
    """
    left = repeated_passages(docs, PASSAGE_LENGTH, PASSAGE_WORDS, readable=True).select(
        "row", F.col("kept").cast("string").alias("kept")).filter("kept is null or length(trim(kept)) > 0")
    new = {"text": F.coalesce("kept", "row.text"),
           "n_chars": F.when(F.col("kept").isNotNull(), F.length("kept")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return left.select(*[(new.get(c) if new.get(c) is not None else F.col(f"row.`{c}`")).cast(
        docs.schema[c].dataType).alias(c) for c in docs.columns])
