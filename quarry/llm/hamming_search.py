"""Nearest neighbours by inner product over multi-index hashing.

Vectors become binary codes: centred, projected on their principal axes and
rotated so that the signs lose as little as possible.  A code is split into
bytes, and each byte has an index from its value to the rows that hold it.
If two codes differ in at most ``radius`` bits, some byte of them differs in
at most ``radius / bytes`` bits; looking up every value that close to a byte
of the query therefore finds every code within the radius.  What is found is
ranked by the vectors themselves, in double precision.

The rotation and the radius are learned on a bounded sample; every vector is
indexed.  Queries and vectors meet in blocks of bounded size.

Vectors that are null, zero, of another length than most, or that hold null
or non-finite components take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table

SAMPLE_ROWS = 8_000
CODE_BITS = 64
BLOCK_ROWS = 16_384
COVERED = 0.98  # share of a sample query's neighbours that the radius must reach
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)


@dataclass(frozen=True)
class Codes:
    """How vectors become codes, and how far apart the codes of neighbours are."""

    norm: float  # of the longest vector
    mean: np.ndarray
    axes: np.ndarray
    radius: int

    def directions(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose cosine orders candidates as the inner product does:
        candidates get a further component that brings all to one length."""
        if query:
            return np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])
        rest = np.sqrt(np.maximum(0, self.norm ** 2 - (x ** 2).sum(axis=1)))
        return np.column_stack([x, rest]) / self.norm

    def encode(self, x: np.ndarray, query: bool) -> np.ndarray:
        return np.packbits((self.directions(x, query) - self.mean) @ self.axes > 0, axis=1)


def learn_codes(x: np.ndarray, norm: float, k: int, bits: int = CODE_BITS, rounds: int = 30) -> Codes:
    """Learn rotation and radius on a sample; each fourth vector is a trial query."""
    plain = Codes(norm, np.zeros(x.shape[1] + 1), np.zeros((x.shape[1] + 1, 0)), 0)
    unit = plain.directions(x, query=False)
    mean = unit.mean(axis=0)
    _, vectors = np.linalg.eigh((unit - mean).T @ (unit - mean))
    axes = vectors[:, ::-1][:, :bits]
    y = (unit - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(y @ turn > 0, 1.0, -1.0).T @ y)
        turn = (left @ right).T
    found = Codes(norm, mean, axes @ turn, 0)
    trial = np.arange(0, len(x), max(4, len(x) // 500))
    scores = x[trial] @ x.T
    scores[np.arange(len(trial)), trial] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :max(1, min(k, len(x) - 1))]
    apart = _BITS[found.encode(x[trial], True)[:, None, :] ^ found.encode(x, False)[nearest]].sum(axis=2)
    return Codes(norm, mean, found.axes, int(np.ceil(np.quantile(apart, COVERED))))


class MultiIndex:
    """One block of vectors with an index for each byte of their codes."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, codes: Codes) -> None:
        self.ids, self.x, self.codes = ids, x, codes
        self.rough = x.astype(np.float32)
        self.code = codes.encode(x, query=False)
        self.order = [np.argsort(column, kind="stable") for column in self.code.T]
        self.bounds = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(self.code.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        near = radius // len(code)
        hit = np.zeros(len(self.ids), dtype=bool)
        for value, order, bounds in zip(code, self.order, self.bounds):
            for other in np.flatnonzero(_BITS[np.arange(256) ^ value] <= near):
                hit[order[bounds[other]:bounds[other + 1]]] = True
        rows = np.flatnonzero(hit)
        return rows[_BITS[self.code[rows] ^ code].sum(axis=1) <= radius]

    def search(self, own: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows; the whole block where the radius holds fewer."""
        rows = self.within(code, self.codes.radius)
        rows = rows[self.ids[rows] != own]
        if len(rows) < k:
            rows = np.flatnonzero(self.ids != own)
        if len(rows) > 4 * k:  # single precision is enough to drop what can't be among the best
            rough = self.rough[rows] @ vector.astype(np.float32)
            least = np.partition(rough, -k)[-k]
            rows = rows[rough >= least - 1e-4 * self.codes.norm * np.linalg.norm(vector)]
        scores = (self.x[rows] * vector).sum(axis=1)
        best = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows[best]], scores[best]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector of the most frequent length."""
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")).filter(
        "vec_id is not null and v is not null and size(v) > 0").filter(
        F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("v", lambda c: c != 0))
    usual = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("v") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of every query, best first, ties to the smaller id.

    ``is_query`` is a condition over ``vec_id``.  Rows that repeat the query's
    id are never its neighbours.
    """
    rows = usable(vectors)
    count, norm = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "v", F.lit(0.0), lambda s, c: s + c * c)))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    codes = learn_codes(np.stack(sample["v"]), norm, k) if count > 1 else None
    blocks = -(-count // BLOCK_ROWS) or 1
    query_blocks = -(-rows.filter(is_query).count() // BLOCK_ROWS) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block) and codes:
            index = MultiIndex(block["vec_id"].to_numpy(), np.stack(block["v"]), codes)
            wanted = np.stack(queries["v"])
            for own, vector, code in zip(queries["vec_id"], wanted, codes.encode(wanted, query=True)):
                ids, scores = index.search(own, vector, code, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    queries = dealt(rows.filter(is_query).dropDuplicates(["vec_id"]), "q", query_blocks, "b", blocks)
    stored = dealt(rows, "b", blocks, "q", query_blocks)
    met = queries.groupBy("q", "b").cogroup(stored.groupBy("q", "b")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
