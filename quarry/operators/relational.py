"""Generic relational operators: key audits, self-joins, banding, sampling."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage, staged

AUDIT_COLUMNS = ["table_name", "column_name", "check", "bad_rows"]


def key_audit(tables: Mapping[str, DataFrame], primary_keys: Mapping[str, str],
              foreign_keys: Iterable[tuple[str, str, str, str]]) -> DataFrame:
    """Duplicate, NULL and orphan key counts; zero counts are reported.

    * ``duplicate``: rows whose primary-key value occurs more than once
      (every such row counts).  Partial aggregation collapses repeats before
      the shuffle, so a hot key costs one row per map task.
    * ``null``: rows with a NULL in the key column.
    * ``orphan``: rows whose non-NULL foreign key has no parent row; the rows
      are counted per key first, so the anti-join sees a hot key once.
    """
    parts: list[DataFrame] = []
    fks = list(foreign_keys)
    for name, df in tables.items():
        pk = primary_keys[name]
        child_fks = [c for (t, c, _, _) in fks if t == name]
        null_counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in [pk, *child_fks]])
        stack = ", ".join(f"'{c}', `{c}`" for c in [pk, *child_fks])
        parts.append(null_counts.selectExpr(
            f"stack({1 + len(child_fks)}, {stack}) as (column_name, bad_rows)")
            .select(F.lit(name).alias("table_name"), "column_name",
                    F.lit("null").alias("check"), "bad_rows"))
        dup = (df.where(F.col(pk).isNotNull()).groupBy(pk).count()
               .where(F.col("count") > 1)
               .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("bad_rows")))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(pk).alias("column_name"),
                                F.lit("duplicate").alias("check"), "bad_rows"))
    for child, col, parent, parent_key in fks:
        keys = tables[parent].select(F.col(parent_key).alias(col)).distinct()
        orphans = (tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                   .join(keys, col, "left_anti")
                   .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("bad_rows")))
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(col).alias("column_name"),
                                    F.lit("orphan").alias("check"), "bad_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_parent(df: DataFrame, id_col: str, parent_of: Column, keep: Sequence[str],
                how: str = "left", prefix: str = "manager_") -> DataFrame:
    """One-level self-join from each row to its parent row.

    ``parent_of`` computes the parent's id from the child row.  Each parent
    has a bounded number of children here, so a plain equi-join suffices.
    """
    child = df.alias("c").withColumn("_parent_id", parent_of)
    parent = df.select(F.col(id_col).alias("_pid"),
                       *[F.col(c).alias(prefix + c) for c in keep])
    return child.join(parent, F.col("_parent_id") == F.col("_pid"), how).drop("_parent_id")


def join_peers(df: DataFrame, keys: Sequence[str], id_col: str,
               other: str = "other_") -> DataFrame:
    """Ordered pairs of different rows sharing every key (NULLs never match).

    The result holds, per key group of size g, g·(g−1) rows by definition;
    it is meant for naturally small groups such as namesakes.
    """
    left = df.select(id_col, *keys).where(
        F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    right = left.select(F.col(id_col).alias(other + id_col), *keys)
    return (left.join(right, list(keys))
            .where(F.col(id_col) != F.col(other + id_col))
            .select(id_col, other + id_col, *keys))


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducible per seed.

    Each row gets a seeded 64-bit hash of its content and the n smallest are
    kept.  The top-n runs as a per-partition bounded heap followed by one
    merge, so memory stays O(n) per task whatever the table size.  Identical
    rows hash alike; they are interchangeable, so ties are harmless.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (df.withColumn("_k", key).orderBy("_k", *cols).limit(n).drop("_k"))


def band(col: Column, bounds: Sequence[tuple[float, str]], default: str) -> Column:
    """Searched CASE: the first ``(lower_bound, label)`` that ``col >=`` wins."""
    expr = None
    for lower, label in bounds:
        expr = F.when(col >= lower, label) if expr is None else expr.when(col >= lower, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def row_number_within(df: DataFrame, group: str, order: Sequence[str],
                      out: str = "_rn") -> DataFrame:
    """``out`` = 1, 2, ... within each value of ``group`` in ``order``.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)``
    without sending a whole group to one task: rows are range-partitioned on
    ``(group, order)`` and checkpointed, each partition counts its rows per
    group (a table of partitions × groups, meant for few groups such as class
    labels), and one ``mapInPandas`` pass numbers the rows from those
    offsets.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, group, *order)
                         .sortWithinPartitions(group, *order)
                         .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid", group).count().collect()
    offsets: dict[tuple, int] = {}
    running: dict = {}
    for r in sorted(counts, key=lambda r: r["_pid"]):
        g = r[group]
        offsets[(r["_pid"], g)] = running.get(g, 0)
        running[g] = running.get(g, 0) + r["count"]
    schema = T.StructType([f for f in ranged.schema.fields if f.name != "_pid"]
                          + [T.StructField(out, T.LongType())])

    def number(batches):
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.drop(columns=["_pid"]).assign(**{out: pd.Series([], dtype="int64")})
                continue
            pid = int(pdf["_pid"].iloc[0])
            groups = pdf[group].tolist()
            nums = []
            for g in groups:
                key = None if g is None or (isinstance(g, float) and math.isnan(g)) else g
                seen[key] = seen.get(key, 0) + 1
                nums.append(offsets.get((pid, key), 0) + seen[key])
            yield pdf.drop(columns=["_pid"]).assign(**{out: nums})

    return ranged.mapInPandas(number, schema=schema)


def total_before(df: DataFrame, order: Sequence[str], value: str,
                 out: str = "_before") -> DataFrame:
    """``out`` = sum of ``value`` over all rows strictly earlier in ``order``
    (a global prefix sum).

    Rows are range-partitioned on ``order`` and checkpointed; per-partition
    totals (one row per partition) give each partition its starting offset
    and one ``mapInPandas`` pass finishes the scan, so no task ever holds
    more than its own range.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id()))
    totals = {r["_pid"]: r["t"] for r in
              ranged.groupBy("_pid").agg(F.sum(value).alias("t")).collect()}
    offsets, running = {}, 0
    for pid in sorted(totals):
        offsets[pid] = running
        running += totals[pid] or 0
    schema = T.StructType([f for f in ranged.schema.fields if f.name != "_pid"]
                          + [T.StructField(out, T.DoubleType())])

    def scan(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            if acc is None:
                acc = float(offsets.get(int(pdf["_pid"].iloc[0]), 0))
            vals = pdf[value].fillna(0).astype("float64")
            before = vals.cumsum().shift(1, fill_value=0.0) + acc
            acc += float(vals.sum())
            yield pdf.drop(columns=["_pid"]).assign(**{out: before})

    return ranged.mapInPandas(scan, schema=schema)


def join_theta(left: DataFrame, right: DataFrame, keys: Sequence[str], cond: Column,
               how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` plus a residual condition (for example a hire
    date before the manager's).  The equality keeps it a hash or sort-merge
    join; only the residual is checked per matching pair.

    ``cond`` may name the sides ``l`` and ``r``, as in
    ``F.col("l.hired") < F.col("r.hired")``, which also tells them apart when a
    table is joined with itself.  Without keys use :func:`join_ranges`.
    """
    eq = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    return left.alias("l").join(right.alias("r"), [*eq, cond], how)


def join_ranges(points: DataFrame, ranges: DataFrame, point: str, low: str, high: str,
                keys: Sequence[str] = (), other: str = "other_", bits: int = 32) -> DataFrame:
    """Pairs of a point and a range that holds it: ``low <= point <= high``.

    The three columns are whole numbers from 0 to 2^bits - 1; a NULL bound
    leaves its side open, a NULL point matches nothing.  Columns of ``ranges``
    get the prefix ``other``, so a table can be joined with itself.

    A range is cut into at most two blocks per power of two, each aligned to
    its size, and a point lies in one block of each size.  The join is thus an
    equality on blocks, split and spread like any other, and a pair meets in
    exactly one block: no pair is tested in vain and none comes twice.
    """
    last = (1 << bits) - 1
    size = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("_size")
    named = ranges.select(*[F.col(c).alias(other + c) for c in ranges.columns])
    bounds = named.select("*", F.greatest(F.coalesce(F.col(other + low).cast("long"), F.lit(0)), F.lit(0)).alias("_low"),
                          (F.least(F.coalesce(F.col(other + high).cast("long"), F.lit(last)), F.lit(last)) + 1)
                          .alias("_end"), size)
    first, end = F.expr("shiftright(_low + shiftleft(1L, _size) - 1, _size)"), F.expr("shiftright(_end, _size)")
    pieces = F.array_compact(F.array(F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1)))
    cut = bounds.where(first < end).select(*named.columns, "_size", F.explode(pieces).alias("_block"))
    cut = staged(cut, "ranges")
    sizes = [r["_size"] for r in cut.select("_size").distinct().collect()]  # bits + 1 at most
    spread = points.select("*", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("_size"))
    spread = spread.withColumn("_block", F.expr(f"shiftright(cast(`{point}` as bigint), _size)"))
    on = [F.col(f"p.{c}") == F.col(f"r.{c}") for c in ("_size", "_block")]
    on += [F.col(f"p.{k}") == F.col(f"r.{other}{k}") for k in keys]
    return spread.alias("p").join(cut.alias("r"), on).select(
        *[f"p.{c}" for c in points.columns], *[f"r.{c}" for c in named.columns])


def rows_like_one(df: DataFrame, which: Column, col: str, name: str) -> DataFrame:
    """Rows that share ``col`` with the one row for which ``which`` holds.

    No rows if there is none or its value is NULL; ``ValueError`` if there are
    several, even if their values agree.
    """
    found = df.where(which).select(col).limit(2).collect()
    if len(found) > 1:
        raise ValueError(f"more than one {name}")
    value = found[0][0] if found else None
    return df.where(F.col(col) == F.lit(value)) if value is not None else df.limit(0)


def merge_map_rows(df: DataFrame, by: Sequence[str], maps: str, order: Sequence[str],
                   out: str = "merged") -> DataFrame:
    """One map per group from the maps of its rows; of a key that several rows
    hold, the row that is last in ``order`` wins.

    Entries are compared key by key before anything is collected, so a group
    costs as much as its distinct keys, however many rows it has.  NULL maps
    count as empty; a group of such rows has an empty map.
    """
    entries = (df.select(*by, F.struct(*order).alias("_at"), F.explode(maps).alias("_key", "_value"))
               .groupBy(*by, "_key").agg(F.max_by(F.struct("_value"), "_at").alias("_last")))
    merged = entries.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct("_key", F.col("_last._value").alias("_value")))).alias(out))
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"m.{k}")) for k in by]
    empty = F.map_from_arrays(F.array(), F.array()).cast(merged.schema[out].dataType)
    return (df.select(*by).distinct().alias("g").join(merged.alias("m"), same, "left")
            .select(*[f"g.{k}" for k in by], F.coalesce(f"m.{out}", empty).alias(out)))


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (``IN (subquery)``), each once."""
    return df.join(other.select(*on), list(on), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` without a match.  ``null_aware`` gives SQL ``NOT IN``:
    no rows at all when ``other`` holds a NULL key."""
    out = df.join(other.select(on), on, "left_anti")
    if not null_aware:
        return out
    has_null = other.where(F.col(on).isNull()).limit(1).count() > 0
    return out.limit(0) if has_null else out.where(F.col(on).isNotNull())


def filter_vs_aggregate(df: DataFrame, col: str, agg: str = "avg", op: str = ">") -> DataFrame:
    """Rows compared with one aggregate of their own column (a scalar
    subquery): above the mean, at the minimum, and so on."""
    value = df.agg(getattr(F, agg)(F.col(col))).first()[0]
    ops = {">": F.col(col) > value, ">=": F.col(col) >= value, "=": F.col(col) == value,
           "!=": F.col(col) != value, "<": F.col(col) < value, "<=": F.col(col) <= value}
    return df.where(ops[op])


def share_of_total(df: DataFrame, by: Sequence[str], value: str, base_total,
                   out: str = "pct") -> DataFrame:
    """Group total of ``value`` and its percentage of ``base_total`` (a
    number computed over the unjoined base table)."""
    return (df.groupBy(*by).agg(F.sum(value).alias("total"))
            .withColumn(out, F.try_divide(F.col("total").cast("double") * 100.0,
                                          F.lit(base_total).cast("double"))))


def with_previous(df: DataFrame, order: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds the previous row's value and the change from it (NULL first)."""
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    prev = F.lag(value).over(w)
    return df.withColumn(f"prev_{value}", prev).withColumn(f"{value}_change",
                                                           F.col(value) - prev)


def best_per_group(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows holding their group's highest ``value``, ties kept.  A group
    maximum joined back, so no group is sorted."""
    best = df.groupBy(*by).agg(F.max(value).alias("_best"))
    return df.join(best, list(by)).where(F.col(value) == F.col("_best")).drop("_best")


def dense_top_n(df: DataFrame, by: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows at the n highest distinct values per group (possibly more than n
    rows); Spark plans the rank filter as a per-group limit before the
    window."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order``; planned as a bounded per-partition heap
    (``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def backfill(df: DataFrame, renames: Mapping[str, str], derived: Mapping[str, Column]
             ) -> DataFrame:
    """Renamed columns plus derived ones computed on every row (a new table
    rather than an in-place update)."""
    return df.withColumnsRenamed(dict(renames)).withColumns(dict(derived))


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """The numeric or the categorical (string and boolean) columns."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)
    categorical = (T.StringType, T.BooleanType)
    want = numeric if kind == "numeric" else categorical
    return df.select(*[f"`{f.name}`" for f in df.schema.fields if isinstance(f.dataType, want)])
