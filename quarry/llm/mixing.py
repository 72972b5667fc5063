"""Mix sources to target weights by entropy balancing.

Each source shall give a set number of words.  Of all ways to repeat or leave
out documents that reach it, entropy balancing takes the one closest to taking
every document once.  Its solution is a rate for each document that is
exponential in the document's size, cut at the most copies allowed; the one
unknown, the source's tilt, is found by Newton steps on the convex dual.  The
sources' constraints share no document, so the dual falls apart by source and
Spark solves all of them at the same time.

Rates become copies by ordered sampling: each document gets the whole part of
its rate, and the fractions decide the order in which documents of a source get
one copy more, until its words are reached.  The last one gives a part of its
words only, so every source gives its target to the word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.operators.order import running_total
from quarry.session import staged

WORD = r"[^\x20\x09-\x0D]+"


def with_targets(sources: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Add ``target`` to sources with ``source`` and ``source_size``.

    Weights are dealt in code-point order of the names, null last, repeating.
    The targets add up to ``share`` of all sizes; none exceeds ``most`` times
    its source's size, and what that cuts off is shared by the others.
    """
    numbered = running_total(sources.withColumn("one", F.lit(1).cast("long")),
                             [F.col("source").isNull(), F.col("source")], "one", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    numbered = staged(numbered.select("source", "source_size", weight.cast("double").alias("weight")), "sources")
    limit = (F.col("source_size") * most).cast("double")
    total = share * (numbered.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # the level only rises, and each round fills a source at least
        over = limit <= F.col("weight") * level
        row = numbered.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    level = level if row[2] else math.inf
    return numbered.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def balance(size: np.ndarray, count: np.ndarray, target: float, most: int) -> float:
    """The tilt at which documents taken ``min(most, exp(tilt * size))`` times hold ``target`` words.

    Newton steps on the dual, halving the interval that holds the solution
    whenever a step would leave it.
    """
    words = size * count
    low = min(0.0, math.log(target / words.sum())) / size.min()
    high = math.log(most) / size.min()
    tilt = 0.0
    for _ in range(200):
        rate = np.exp(np.minimum(tilt * size, math.log(most)))
        miss = float((words * rate).sum()) - target
        if abs(miss) <= 1e-9 * target:
            break
        low, high = (low, tilt) if miss > 0 else (tilt, high)
        slope = float((words * size * rate)[tilt * size < math.log(most)].sum())
        step = tilt - miss / slope if slope else high
        tilt = step if low < step < high else (low + high) / 2
    return tilt


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2,
        seed: int = 42) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    A document's size is its number of words, 0 for null and empty texts,
    which are never taken.  Null is a source like others.  The order in which
    documents are taken again comes from a hash of their id, so runs agree;
    rows that repeat an id count one by one.
    """
    sizes = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "sizes")
    sources = with_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        # a row for each size that occurs: about sqrt(2 * words) of them at most, since sizes add up to the words
        rows = group[group["size"] > 0].sort_values("size")
        target = group["target"].iloc[0]
        tilt = balance(rows["size"].to_numpy(float), rows["count"].to_numpy(float), target, most) if target > 0 else 0.0
        return pd.DataFrame({"source": group["source"].iloc[:1], "tilt": [tilt]})

    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    histogram = sizes.groupBy("source", "size").count()
    tilts = (histogram.alias("a").join(sources.alias("b"), same).select("a.*", "b.target")
             .groupBy("source").applyInPandas(solve, "source string, tilt double"))
    tilted = staged(tilts.alias("a").join(sources.alias("b"), same).select("b.*", "a.tilt"), "tilts")

    drawn = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) + 0.5) / (1 << 40)
    rate = F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))).otherwise(0.0)
    rated = (sizes.alias("a").join(tilted.alias("b"), same)
             .select("a.*", "b.source_size", "b.target", rate.alias("rate"))
             .withColumn("whole", F.floor("rate"))
             .withColumn("more", F.when(F.col("whole") < most, F.col("size")).otherwise(0))
             .withColumn("turn", F.try_divide(drawn, F.col("rate") - F.col("whole"))))
    order = [F.col("source"), F.col("turn").isNull(), F.col("turn"), F.col("doc_id"), F.col("size")]
    placed = running_total(rated, order, "more", "upto").withColumn("before", F.col("upto") - F.col("more"))
    starts = placed.groupBy("source").agg(F.min("before").alias("start"),
                                          F.sum(F.col("whole") * F.col("size")).alias("given"))
    again = F.round("target").cast("long") - F.col("given") - (F.col("before") - F.col("start"))
    return (placed.alias("a").join(starts.alias("b"), same)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(again, "more"))).alias("taken"),
                    "a.source", "rate"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix(read_table(spark, root, "documents"))
