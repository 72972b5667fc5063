"""Totals over hierarchies of any depth, loops included.

Rows name their parent.  Totals for everything below a row come from pointer
doubling: after k rounds every row knows its ancestor 2^k levels up and the
sums over the levels nearer than that, so a hierarchy of depth d takes about
log2(d) joins and no table of all ancestor pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import staged


def valid_parents(df: DataFrame, key: str, parent: str) -> DataFrame:
    """``df`` with ``parent`` set to NULL where it names the row itself or no row."""
    known = df.select(F.col(key).alias("_known"))
    return (df.join(known, (F.col(parent) == F.col("_known")) & (F.col(parent) != F.col(key)), "left")
            .withColumn(parent, F.col("_known")).drop("_known"))


def loops(links: DataFrame, key: str, parent: str) -> DataFrame:
    """Rows that reach themselves by following parents, with ``ring``, the
    smallest key of their loop.

    What can be reached in 2^k steps shrinks to the loops alone; it has done so
    once twice the steps reach as much.
    """
    step = staged(links.where(F.col(parent).isNotNull()).select(
        F.col(key).alias("id"), F.col(parent).alias("up")), "steps")
    reached, before = step.select("up").distinct().count(), -1
    jump = step
    while reached not in (0, before):
        jump = staged(jump.alias("a").join(jump.alias("b"), F.col("a.up") == F.col("b.id"))
                      .select("a.id", "b.up"), "steps")
        before, reached = reached, jump.select("up").distinct().count()
    ring = step.join(jump.select(F.col("up").alias("id")).distinct(), "id").withColumn("ring", F.col("id"))
    changed = reached
    while changed:  # the smallest key within 1, 2, 4, ... steps
        ring = staged(ring, "rings")
        after = ring.alias("a").join(ring.alias("b"), F.col("a.up") == F.col("b.id")).select(
            "a.id", "b.up", F.least("a.ring", "b.ring").alias("ring"), (F.col("b.ring") < F.col("a.ring")).alias("new"))
        changed = after.where("new").count()
        ring = after.drop("new") if changed else ring
    return ring.select(F.col("id").alias(key), "ring")


def totals_below(df: DataFrame, key: str, parent: str, values: Sequence[str]) -> DataFrame:
    """Per row, the sums of the non-NULL columns ``values`` over all rows below it.

    A row is below another if following parents leads from it there.  Each row
    counts once and never for itself, also in a loop, where everyone is below
    everyone else.  ``key`` is unique; ``parent`` is NULL or an existing key.
    """
    ring = loops(df, key, parent)
    state = staged(df.join(ring, key, "left").select(
        F.col(key).alias("id"), F.when(F.col("ring").isNull(), F.col(parent)).alias("up"), "ring",
        *values, *[F.col(v).alias(f"own_{v}") for v in values]), "totals")
    sums = [F.sum(v).alias(f"more_{v}") for v in values]
    while state.where("up IS NOT NULL").limit(1).count():
        more = state.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(*sums)
        higher = state.select(F.col("id").alias("up"), F.col("up").alias("next"))
        state = staged(state.join(more, "id", "left").join(higher, "up", "left").select(
            "id", F.col("next").alias("up"), "ring",
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).cast(df.schema[v].dataType).alias(v) for v in values],
            *[f"own_{v}" for v in values]), "totals")
    around = state.where("ring IS NOT NULL").groupBy("ring").agg(*sums)
    return state.join(around, "ring", "left").select(
        F.col("id").alias(key),
        *[(F.coalesce(f"more_{v}", v) - F.col(f"own_{v}")).cast(df.schema[v].dataType).alias(v) for v in values])
