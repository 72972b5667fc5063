"""Near duplicates by the Jaccard index of word shingles, with adaptive prefixes.

Every text is the set of its word shingles.  All sets are sorted by one
global order, rare shingles first.  If two sets are similar enough, their
first elements, as many as could be missing from the other set plus ``k``,
have at least ``k`` elements in common.  A small ``k`` keeps the prefix short,
but few shared shingles then make a candidate; a document whose prefix holds
frequent shingles lengthens it and in return asks for more shared shingles.
A pair needs the smaller number of its two documents.

Before they become candidates, two documents compare their sketches: one bit
for each hash value, flipped by every element that has it.  Sketches differ in
no more bits than the sets differ in elements, so too many bits rule a pair
out for certain.  What is left is verified on the whole sets.

Documents with equal sets count as one, so copies are never paired.  In a group
of near copies each document is first compared with the most typical one, the
one whose shingles most others share.  All other pairs are looked at only where
that leaves members of a group unconnected, so every pair that could join two
components is verified.

Texts without words are empty sets and are linked with nothing.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table, slices_of
from quarry.session import staged
from quarry.llm.components import components

COUNTER_BITS = 22  # shingle frequencies are kept in so many hashed counters
SEGMENT_BITS = 16
COSTLY = 200  # shared postings from which a prefix is lengthened
LEAST_SHARED, MOST_SHARED = 3, 8
SKETCH_WORDS = 8  # 64 bits each
MISSING = -(1 << 63)  # stands for a null id in joins

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD = np.ones(256, dtype=bool)
_WORD[[32, *range(9, 14)]] = False
_RANDOM = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text."""
    for run in slices_of([t or "" for t in texts], 1_000_000):
        data = [t.encode("utf-8", "replace") for t in run]
        joined = np.frombuffer(b" ".join([*data, b""]), dtype=np.uint8)
        edge = np.flatnonzero(np.diff(_WORD[joined], prepend=False, append=False))
        starts, lengths = edge[::2], edge[1::2] - edge[::2]
        if len(starts):
            letters = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
            offset = letters - np.repeat(starts, lengths)
            powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
            values = _RANDOM[_FOLD[joined[letters]]] * powers[offset]
            words = _mixed(np.add.reduceat(values, np.r_[0, np.cumsum(lengths)[:-1]]))
        else:
            words = np.zeros(0, dtype=np.uint64)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)]))
        for first, last in zip(bounds[:-1], bounds[1:]):
            w = words[first:last]
            size = min(width, len(w))  # fewer words are one shingle
            parts = [w[i:len(w) - size + 1 + i] for i in range(size)]
            total = np.zeros(len(parts[0]) if parts else 0, dtype=np.uint64)
            for part in parts:
                total = _mixed(total * np.uint64(3) + part)
            yield np.unique(total)


def shingle_classes(docs: DataFrame, width: int) -> np.ndarray:
    """Frequency class of every hashed counter (4 steps per doubling), over all documents.

    Each task counts on its own; its counters travel in compressed segments
    and are summed by segment.
    """
    segments = 1 << (COUNTER_BITS - SEGMENT_BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in batches:
            for found in shingle_sets(list(batch["text"]), width):
                np.add.at(counters, (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        yield pd.DataFrame({"segment": range(segments), "counts": [
            zlib.compress(part.tobytes(), 1) for part in counters.reshape(segments, -1)]})

    def total(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        summed = np.zeros(1 << SEGMENT_BITS, dtype=np.uint64)
        for part in parts["counts"]:
            summed += np.frombuffer(zlib.decompress(part), dtype=np.uint32)
        classes = np.minimum(255, 4 * np.log2(1 + summed)).astype(np.uint8)
        return pd.DataFrame({"segment": [key[0]], "counts": [classes.tobytes()]})

    schema = "segment int, counts binary"
    found = docs.select("text").mapInPandas(count, schema).groupBy("segment").applyInPandas(total, schema)
    classes = np.zeros((segments, 1 << SEGMENT_BITS), dtype=np.uint8)
    for row in found.collect():  # one byte for each counter, whatever the number of documents
        classes[row["segment"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return classes.ravel()


def set_prefix(found: np.ndarray, classes: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set in the global order, and how many of its elements a partner must share.

    ``usual`` is the frequency that a counter has by chance; what exceeds it
    estimates the candidates that a shingle brings.
    """
    n = len(found)
    if not n:
        return found, 0
    frequency = classes[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    order = np.argsort((frequency.astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8)))
    spare = n - -(-percent * n // 100)  # elements that a similar set may lack
    extra = np.maximum(0, 2.0 ** (frequency[order] / 4) - 1.5 * usual)
    shared = min(LEAST_SHARED, n - spare)
    while shared < MOST_SHARED and spare + shared < n and extra[:spare + shared].sum() > COSTLY * 2 ** (shared - LEAST_SHARED):
        shared += 1
    return found[order[:spare + shared]], shared


def set_sketch(found: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of elements falls on i."""
    odd = np.bincount((found % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """False only if the sizes ``n`` or the sketches prove that two sets are too different."""
    bits = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
            & ((100 + percent) * bits <= (100 - percent) * (a["n"] + b["n"])))


def _documents_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: hash of its text, size, identity and sketch of its set, its prefix and required matches."""
    found = shingle_classes(docs, width)
    usual = float(2.0 ** (np.median(found[found > 0]) / 4)) if found.any() else 0.0
    classes = docs.sparkSession.sparkContext.broadcast(found)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in shingle_sets(list(batch["text"]), width):
                prefix, shared = set_prefix(found, classes.value, usual, percent)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             prefix.view(np.int64), shared, set_sketch(found)))
            yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n", "set_id", "prefix", "shared", "sketch"])], axis=1).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
        describe, "doc_id long, text_hash long, n long, set_id binary, prefix array<long>, shared int, sketch array<long>")


def _probably_in(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``wanted``, and about one in sixteen of the others.

    A join that follows then moves few texts.  Every task gets two bytes for each wanted row.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(16 * wanted.count() + 1))
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "bucket").filter(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def _verified(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough.

    The sets are made anew from the texts of the documents in ``pairs``.
    """

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(list(batch["text"]), width)]
            same = [hashlib.blake2b(f, digest_size=16).digest() == bytes(s) for f, s in zip(found, batch["set_id"])]
            yield pd.DataFrame({"id": batch["id"], "found": found})[same]

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = staged(distinct.join(members, "id", "left_semi").select(
        "id", "set_id", F.coalesce("first.doc_id", F.lit(MISSING)).alias("doc_id"), "first.text_hash"), "wanted")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("doc_id"),
                        F.xxhash64("text").alias("text_hash"), "text")
    sets = staged(_probably_in(texts, wanted, ["doc_id", "text_hash"]).join(wanted, ["doc_id", "text_hash"]).select("id", "set_id", "text").mapInPandas(
        whole, "id long, found binary"), "whole")
    left = sets.select(F.col("id").alias("a"), F.col("found").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("found").alias("right"))
    return pairs.join(left, "a").join(right, "b").filter(similar("left", "right")).select("a", "b")


def linked_sets(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their sets, and the ``component`` of each distinct set that has elements.

    ``first`` names one row of a set by ``doc_id`` and ``text_hash``: that with
    the smallest id, null after all others.
    """
    rows = staged(_documents_sets(docs, width, percent), "sets")
    first = staged(rows.filter("n > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"),
        F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.first("shared").alias("shared"), F.first("sketch").alias("sketch")).withColumn("id", F.monotonically_increasing_id()), "distinct")

    holders = F.count(F.lit(1)).over(Window.partitionBy("token"))
    shared = staged(first.select("id", "n", "shared", F.explode("prefix").alias("token"))
                    .withColumn("holders", holders).filter("holders > 1"), "shared")

    # only documents that share enough of their prefix with others
    enough = F.least(F.lit(LEAST_SHARED), "shared")
    able = shared.groupBy("id").agg(F.count(F.lit(1)).alias("common"), F.first(enough).alias("enough"),
                                    F.sum("holders").alias("typical")).filter("common >= enough")
    shared = staged(shared.drop("holders").join(first.select("id", "sketch").join(able.select("id", "typical"), "id"), "id"), "able")

    row = F.struct("id", "n", "sketch")
    most_typical = F.first(row).over(Window.partitionBy("token").orderBy(F.desc("typical"), "id"))
    compared = shared.select("token", "shared", row.alias("x"), most_typical.alias("y")).filter(
        (F.col("x.id") != F.col("y.id")) & _may_link(F.col("x"), F.col("y"), percent))
    near = staged(compared.groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
                  .agg(F.count(F.lit(1)).alias("common"), F.first(enough).alias("enough"))
                  .filter("common >= enough or common > 1").select("a", "b"), "near")
    links = staged(_verified(near, first, docs, width, percent), "links")
    grouped = components(links)

    # all other pairs, where a shingle still stands in several components
    known = staged(shared.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id")), "known")
    mixed = known.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low < high").select("token")
    known = staged(known.join(mixed, "token", "left_semi"), "mixed")
    a, b = (known.select("token", F.struct("id", "n", "sketch", "shared", "component").alias(s)) for s in "xy")
    rest = (a.join(b, "token").filter((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
                                      & _may_link(F.col("x"), F.col("y"), percent))
            .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
            .agg(F.count(F.lit(1)).alias("common"), F.first(F.least("x.shared", "y.shared")).alias("needed"))
            .filter("common >= needed").select("a", "b"))
    rest = staged(rest.join(near, ["a", "b"], "left_anti"), "rest")
    more = staged(_verified(rest, first, docs, width, percent), "links")
    final = grouped if more.isEmpty() else components(links.union(more))

    return rows, first.join(final, "id", "left").select("set_id", "first", F.coalesce("component", "id").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard index of ``percent`` (over 67) or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links, one row per input row.  Null counts as no text; null
    ids are never the smallest unless a class has no other.
    """
    rows, classes = linked_sets(docs, width, percent)
    least = classes.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = staged(classes.join(least, "component").select("set_id", "component_id"), "classes")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(
        named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=90)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each class of near duplicates, that with the smallest id.

    Rows with a null or repeated id are told apart by their texts.  Texts
    without words are in no class and all stay.
    """
    rows, classes = linked_sets(docs, width=5, percent=80)
    best = classes.groupBy("component").agg(F.min("first").alias("first")).select(
        "first.doc_id", "first.text_hash", F.lit(False).alias("wordless"))
    wordless = rows.filter("n = 0").select("doc_id", "text_hash", F.lit(True).alias("wordless")).distinct()
    kept = staged(best.union(wordless).select(
        F.coalesce("doc_id", F.lit(MISSING)).alias("key"), "text_hash", "wordless"), "kept")
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("key"),
                        F.xxhash64("text").alias("text_hash"))
    # the same id and text again is the same document, unless it has no words
    found = keyed.join(kept, ["key", "text_hash"]).withColumn(
        "own", F.when(F.col("wordless"), F.monotonically_increasing_id()))
    again = Window.partitionBy("key", "text_hash", "own").orderBy(F.xxhash64("row"))
    return found.withColumn("number", F.row_number().over(again)).filter("number = 1").select("row.*")
