"""Sequence packing by length histogram, shortest pack first.

Documents are cut into full sequences and one rest each.  What the rests look
like is fully described by a histogram of their lengths, which has at most
``SEQUENCE - 1`` bars however many documents there are.  Lengths are placed
from the longest to the shortest; each goes to the packs with the most room,
and packs of equal contents are one pattern with a count, so a step costs as
much as there are patterns, not packs.  Rests then find their place by rank:
the n-th rest of a length takes the n-th place that the patterns keep for it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import tokenizer_path, worker_bpe
from quarry.llm.common import read_table
from quarry.session import staged

SEQUENCE = 1024
END = np.zeros(1, dtype="<u4").tobytes()  # id 0 closes every document


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (count, lengths in order) that hold ``histogram[n]`` pieces of each length n.

    Longest lengths first, each into the packs with the most room.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    done: dict[tuple[int, ...], int] = defaultdict(int)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                by_room[size - length][(length,)] += left
                break
            lengths = next(iter(by_room[room]))
            count = by_room[room].pop(lengths)
            each = min(count, left)
            if count > each:
                by_room[room][lengths] = count - each
            target = by_room[room - length] if room > length else done
            target[lengths + (length,)] += each
            left -= each
    for packs in by_room.values():
        for lengths, count in packs.items():
            done[lengths] += count
    return [(count, lengths) for lengths, count in sorted(done.items(), reverse=True)]


@dataclass(frozen=True)
class Places:
    """For each length, where the pieces of each rank go."""

    starts: dict[int, np.ndarray]  # first rank of each run of places
    first: dict[int, np.ndarray]  # sequence of that rank
    offsets: dict[int, np.ndarray]


def places_of(patterns: list[tuple[int, tuple[int, ...]]]) -> Places:
    """Number the sequences pattern by pattern and list each length's places."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    columns = {n: np.array(r, dtype=np.int64).T for n, r in runs.items()}
    return Places(*({n: c[i] for n, c in columns.items()} for i in range(3)))


def encoded_pieces(docs: DataFrame, path: str, size: int = SEQUENCE) -> DataFrame:
    """Cut each document's ids into pieces of ``size`` and a rest."""

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = worker_bpe(path)
        for texts in batches:
            out = []
            for text in texts:
                ids = bpe.encode(text or "") + END
                total = len(ids) // 4
                out.append([{"start": s, "length": min(size, total - s), "doc_tokens": total,
                             "ids_crc32": zlib.crc32(ids[4 * s:4 * (s + size)])} for s in range(0, total, size)])
            yield pd.Series(out)

    return docs.select("doc_id", F.explode(pieces("text")).alias("piece")).select("doc_id", "piece.*")


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: the number, from 0, of a piece among those of its length.

    Every length is dealt to sub-groups by a hash of the piece, each sub-group
    is numbered on its own and moved up by the sizes of the ones before it, so
    a length that a third of all pieces share is not numbered in one task.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each length and part at most, whatever the number of pieces
    base = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("within", F.row_number().over(within) - 1).join(base, ["length", "part"])
            .withColumn("rank", F.col("within") + F.col("base")).drop("part", "within", "base"))


def pack(docs: DataFrame, path: str, size: int = SEQUENCE) -> DataFrame:
    """Pack the documents' ids into sequences of at most ``size``.

    One row per piece: its document, its place there, a checksum of its ids,
    and its place in a sequence.  Null and empty texts are the single id 0.
    """
    pieces = staged(encoded_pieces(docs, path, size), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    found = places_of(pack_histogram(histogram, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.zeros(len(n), dtype=np.int64), np.zeros(len(n), dtype=np.int64)
        for value in np.unique(n):
            rows = np.flatnonzero(n == value)
            run = np.searchsorted(found.starts[value], r[rows], side="right") - 1
            sequence[rows] = found.first[value][run] + r[rows] - found.starts[value][run]
            offset[rows] = found.offsets[value][run]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (ranked(pieces).withColumn("place", place("length", "rank"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*"))


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(read_table(spark, root, "documents"), tokenizer_path())
