"""Global order without one task that sees all rows: running totals, exact
quantiles and counts of rows that beat a row in two respects.

Everything here rests on :func:`running_total`, which sorts by ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import staged


def running_totals(df: DataFrame, order: list[Column], totals: Mapping[str, str]) -> DataFrame:
    """Add, for each ``out: value`` of ``totals``, the sum of the long column
    ``value`` over this row and all before it in ``order``.

    Rows are dealt to tasks by ranges of ``order`` and written with the sums
    within their range; the totals of the ranges, one row each, then move every
    range up.  No task sees more than its range, however many rows there are.
    ``value`` columns are never NULL.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_range", T.IntegerType()),
                           *[T.StructField(out, T.LongType()) for out in totals]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, so_far = TaskContext.get().partitionId(), dict.fromkeys(totals, 0)
        for batch in batches:
            if batch.num_rows:
                sums = {out: pc.cumulative_sum(batch.column(value), start=so_far[out]) for out, value in totals.items()}
                so_far = {out: column[-1].as_py() for out, column in sums.items()}
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([number] * batch.num_rows, pa.int32()), *sums.values()],
                    [*batch.schema.names, "_range", *sums])

    rows = staged(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add, schema), "running")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(*[F.sum(value).alias(f"_sum_{out}") for out, value in totals.items()]).select(
        "_range", *[F.coalesce(F.sum(f"_sum_{out}").over(earlier), F.lit(0)).alias(f"_start_{out}") for out in totals])
    return (rows.join(F.broadcast(starts), "_range")
            .withColumns({out: F.col(out) + F.col(f"_start_{out}") for out in totals})
            .drop("_range", *[f"_start_{out}" for out in totals]))


def running_total(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """:func:`running_totals` of one column."""
    return running_totals(df, order, {out: value})


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Percentiles of ``value`` per group, interpolated between neighbours, as
    an array ``quantiles`` of doubles in the order of ``shares``.

    Equal values are counted first, the counts are totalled in the order of
    group and value, and only the rows around each wanted rank are kept, so no
    group is gathered however many distinct values it has.  NULL values are
    skipped; a group without any other has no row.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_total(staged(counts, "counts"), [*map(F.col, by), F.col("_v")], "_n", "_upto")
    names = list(by) or [F.lit(1).alias("_all")]
    groups = ranked.groupBy(*names).agg(F.min(F.col("_upto") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size"))
    keys = list(by) or ["_all"]
    rows = ranked.select("*", *([] if by else names))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys]
    rows = (rows.alias("r").join(groups.alias("g"), same)
            .select(*[f"r.{k}" for k in keys], "_v", "_size", (F.col("_upto") - F.col("_start")).alias("_last"), "_n"))
    picked = []
    for i, share in enumerate(shares):
        at = (F.col("_size") - 1) * F.lit(float(share))  # rank from 0, between two rows
        for rank in (F.floor(at), F.ceil(at)):
            here = (rank < F.col("_last")) & (rank >= F.col("_last") - F.col("_n"))
            picked.append(F.max(F.when(here, F.col("_v"))).alias(f"_{len(picked)}"))
    found = rows.groupBy(*keys, "_size").agg(*picked)
    values = []
    for i, share in enumerate(shares):
        at = (F.col("_size") - 1) * F.lit(float(share))
        low, high = F.col(f"_{2 * i}"), F.col(f"_{2 * i + 1}")
        values.append(low + (high - low) * (at - F.floor(at)))
    return found.select(*by, F.array(*values).alias("quantiles"))


def count_above_later(df: DataFrame, group: str, key: str, later: str, higher: str, bits: int = 15) -> DataFrame:
    """``(key, n)``: how many rows of the same group have both a larger ``later``
    and a higher ``higher``; rows without any are left out.

    ``later`` is a whole number from 0 to 2^bits - 1.  All larger numbers are
    a union of blocks, one at most for each binary digit: where a row has a 0,
    the block that starts with the same digits and a 1.  So each row appears
    once per digit, as a member of a block or as a question to one, and a
    running total in the order of ``higher`` answers all questions of a block
    at once.  No pair of rows is ever built.
    """
    digit = F.explode(F.sequence(F.lit(0), F.lit(bits - 1)))
    rows = df.select(group, key, F.col(later).cast("long").alias("_x"), F.col(higher).alias("_y"), digit.alias("_bit"))
    shifted = F.expr("shiftright(_x, _bit)")
    rows = rows.select(group, key, "_bit", "_y", shifted.bitwiseOR(F.lit(1)).alias("_block"),
                       (shifted % 2).alias("_member"))
    block = [group, "_bit", "_block"]
    totals = running_total(rows, [*map(F.col, block), -F.col("_y"), F.col("_member")], "_member", "_upto")
    starts = totals.groupBy(*block).agg(F.min(F.col("_upto") - F.col("_member")).alias("_start"))
    return (totals.where("_member = 0").join(starts, block)
            .groupBy(key).agg(F.sum(F.col("_upto") - F.col("_start")).alias("n")).where("n > 0"))
