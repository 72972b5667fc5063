"""Descriptive and inferential statistics over DataFrame columns.

Every operator takes a value column and optional grouping columns ``by`` and
returns one row per group.  Aggregates are Spark built-ins, so each runs as a
partial aggregate on the map side followed by one small shuffle of per-group
buffers.

Exact quantiles use ``percentile`` with a frequency column over pre-counted
``(group, value)`` pairs, so a group's buffer holds its *distinct* values
rather than its rows: prices, quantities and delays have few distinct values
however many rows carry them.  For a continuous measure at very large scale,
use :func:`quantiles_approx`, whose buffer has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import distributions as dist
from quarry.operators.order import exact_quantiles


def _by(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _value_counts(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``(by..., v, c)``: distinct non-NULL values as doubles with their counts."""
    return (df.select(*by, F.col(value).cast("double").alias("v"))
            .where(F.col("v").isNotNull())
            .groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c")))


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-group rows of ``right`` to ``left``; NULL keys match each
    other, since a NULL group is a group too.  ``right`` is one row per group."""
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_g{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, "inner").drop(*[f"_g{i}" for i in range(len(keys))])


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: str | Sequence[str] | None = None) -> DataFrame:
    """``(by..., n, q)``: q is the array of percentiles at ``probs``, each the
    linear interpolation at position p·(n−1) of the sorted values."""
    keys = _by(by)
    counted = _value_counts(df, value, keys)
    return counted.groupBy(*keys).agg(
        F.sum("c").alias("n"),
        F.percentile(F.col("v"), [float(p) for p in probs], F.col("c")).alias("q"))


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, row count, NULL count and NULL percentage."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}")
             for i, f in enumerate(fields)]
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', _n{i}"
                      for i, f in enumerate(fields))
    return (df.agg(*aggs)
            .selectExpr("_rows AS rows",
                        f"stack({len(fields)}, {stack}) AS (column_name, data_type, nulls)")
            .select("column_name", "data_type", "rows", "nulls",
                    F.try_divide(F.col("nulls") * 100.0, F.col("rows")).alias("null_pct")))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, value)")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_percentiles(long, "value", [0.25, 0.5, 0.75], "column_name").drop("n")
    return (moments.join(quart, "column_name", "left")
            .select("column_name", "n", "mean", "stddev", "min",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "max"))


def central_tendency(df: DataFrame, value: str, by: str | Sequence[str] | None = None
                     ) -> DataFrame:
    """Mean, median and mode; among equally frequent values the smallest wins.

    The mode is two aggregations: counts per (group, value), then per group
    the maximum of ``(count, −value)``; the median comes from running counts.
    No group's values are ever gathered in one place.
    """
    keys = _by(by)
    counted = _value_counts(df, value, keys)
    best = counted.groupBy(*keys).agg(F.max(F.struct(F.col("c"), (-F.col("v")).alias("neg"))).alias("_best"))
    medians = exact_quantiles(df, keys, value, [0.5]).select(*keys, F.col("quantiles")[0].alias("median"))
    stats = join_groups(best, medians, keys)
    means = (df.where(F.col(value).isNotNull()).groupBy(*keys)
             .agg(F.avg(F.col(value).cast("double")).alias("mean")))
    return join_groups(means, stats, keys).select(
        *keys, "mean", "median", (-F.col("_best.neg")).alias("mode"))


def dispersion(df: DataFrame, value: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Range, population variance and population standard deviation."""
    keys = _by(by)
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        (F.max(v) - F.min(v)).alias("value_range"),
        F.var_pop(v).alias("var_pop"), F.stddev_pop(v).alias("stddev_pop"))


def quantiles(df: DataFrame, value: str, probs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
              by: str | Sequence[str] | None = None) -> DataFrame:
    """Exact percentiles named ``p<100·prob>`` plus ``iqr`` = p75 − p25."""
    keys = _by(by)
    probs = list(probs)
    for need in (0.25, 0.75):
        if need not in probs:
            probs.append(need)
    q = exact_percentiles(df, value, probs, keys)
    named = [F.col("q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probs)]
    return q.select(*keys, *named,
                    (F.col("q")[probs.index(0.75)] - F.col("q")[probs.index(0.25)]).alias("iqr"))


def quantiles_approx(df: DataFrame, value: str, probs: Sequence[float] = (0.5, 0.9, 0.99),
                     by: str | Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles: rank error at most n/accuracy, fixed memory."""
    keys = _by(by)
    q = (df.where(F.col(value).isNotNull()).groupBy(*keys)
         .agg(F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
              .alias("q")))
    return q.select(*keys, *[F.col("q")[i].alias(f"p{round(p * 100)}")
                             for i, p in enumerate(probs)])


def box_summary(df: DataFrame, value: str, by: str | Sequence[str] | None = None,
                whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers: quartiles, whiskers at the most extreme values inside
    the fences ``q1 − 1.5·iqr`` and ``q3 + 1.5·iqr``, and the outlier count.

    The per-group quartiles are joined back to the pre-counted values, so the
    second pass also runs over distinct values, not rows.
    """
    keys = _by(by)
    counted = _value_counts(df, value, keys)
    quart = counted.groupBy(*keys).agg(
        F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("c")).alias("q"))
    quart = quart.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    lo = F.col("q1") - whisker * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + whisker * (F.col("q3") - F.col("q1"))
    joined = join_groups(counted, quart, keys)
    inside = (F.col("v") >= lo) & (F.col("v") <= hi)
    return joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("high_whisker"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).cast("bigint").alias("outliers")
    ).select(*keys, "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


def shape_moments(df: DataFrame, value: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Biased skewness m3/m2^1.5 and excess kurtosis m4/m2² − 3; NULL when m2 = 0."""
    keys = _by(by)
    v = F.col(value).cast("double")
    out = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.skewness(v).alias("skewness"), F.kurtosis(v).alias("excess_kurtosis"),
        F.var_pop(v).alias("_m2"))
    zero = (F.col("_m2") == 0) | F.col("_m2").isNull()
    return out.select(*keys, F.when(~zero, F.col("skewness")).alias("skewness"),
                      F.when(~zero, F.col("excess_kurtosis")).alias("excess_kurtosis"))


def frequency_table(df: DataFrame, value: str, name: str = "value",
                    count_name: str = "count") -> DataFrame:
    """Count per integer value, with every integer between the smallest and
    largest present, zero-filled.  Only the two bounds reach the driver."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).cast("bigint").alias(name))
              .agg(F.count(F.lit(1)).alias(count_name)))
    bounds = counts.agg(F.min(name), F.max(name)).first()
    spark = df.sparkSession
    if bounds[0] is None:
        return counts
    grid = spark.range(bounds[0], bounds[1] + 1).withColumnRenamed("id", name)
    return (grid.join(counts, name, "left")
            .select(name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
                    .alias(count_name)))


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed.  Empty bins
    are included; a constant column gives one bin."""
    v = F.col(value).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    if lo == hi:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), "count")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    F.when(F.col("bin") == bins, F.lit(hi))
                    .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, value: str, by: str | Sequence[str] | None = None,
                  points: int = 101) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max.

    Bandwidth is Scott's rule, ``s·n^(−1/5)`` with the sample deviation.
    Each value is expanded against its group's grid inside the map stage and
    immediately summed by partial aggregation, so only ``groups × points``
    partial sums are shuffled, whatever the row count.
    """
    keys = _by(by)
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    joined = join_groups(vals, stats, keys)
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = joined.select(*keys, "v", "n", "lo", "h", step.alias("step"),
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    x = F.col("lo") + F.col("j") * F.col("step")
    kern = F.exp(-0.5 * F.pow((x - F.col("v")) / F.col("h"), 2)) / (
        F.col("h") * math.sqrt(2 * math.pi))
    return grid.groupBy(*keys, "j", "lo", "step", "n").agg(F.sum(kern).alias("_s")).select(
        *keys, F.col("j").cast("int").alias("j"), (F.col("lo") + F.col("j") * F.col("step"))
        .alias("x"), (F.col("_s") / F.col("n")).alias("density"))


def covariance_correlation(df: DataFrame, x: str, y: str,
                           by: str | Sequence[str] | None = None) -> DataFrame:
    """Sample covariance and Pearson correlation over complete pairs."""
    keys = _by(by)
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = df.select(*keys, xv.alias("x"), yv.alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    out = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("covariance"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return out.select(*keys, "n", F.when(F.col("n") >= 2, F.col("covariance"))
                      .alias("covariance"),
                      F.when(ok, F.col("covariance") / (F.col("sx") * F.col("sy")))
                      .alias("correlation"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included), each on
    the rows where both are non-NULL.  One pass: all pair moments in one agg."""
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [F.covar_samp(xa, xb).alias(f"c{i}_{j}"),
                     F.stddev_samp(xa).alias(f"sa{i}_{j}"),
                     F.stddev_samp(xb).alias(f"sb{i}_{j}")]
            pairs.append((i, j))
    row_df = df.agg(*aggs)
    stack = []
    for i, j in pairs:
        r = f"CASE WHEN sa{i}_{j} > 0 AND sb{i}_{j} > 0 THEN c{i}_{j} / (sa{i}_{j} * sb{i}_{j}) END"
        stack.append(f"'{cols[i]}', '{cols[j]}', {r}")
        if i != j:
            stack.append(f"'{cols[j]}', '{cols[i]}', {r}")
    return row_df.selectExpr(f"stack({len(stack)}, {', '.join(stack)}) AS (x, y, r)")


def mean_interval(df: DataFrame, value: str, level: float = 0.95,
                  by: str | Sequence[str] | None = None) -> DataFrame:
    """mean ± t(n−1)·s/√n; NULL bounds when n < 2."""
    keys = _by(by)
    v = F.col(value).cast("double")
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("s"))
    tq = dist.student_t_quantile(1.0 - (1.0 - level) / 2.0,
                                 F.when(F.col("n") >= 2, F.col("n") - 1))
    half = F.when(F.col("n") >= 2, tq * F.col("s") / F.sqrt(F.col("n").cast("double")))
    return agg.withColumn("_half", half).select(
        *keys, "n", "mean", (F.col("mean") - F.col("_half")).alias("lower"),
        (F.col("mean") + F.col("_half")).alias("upper"))


def proportion_interval(df: DataFrame, flag: str, z: float = dist.Z_90,
                        by: str | Sequence[str] | None = None) -> DataFrame:
    """Wald interval p ± z·√(p(1−p)/n), not clipped to [0, 1]."""
    keys = _by(by)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                F.avg(F.col(flag).cast("double")).alias("p"))
    half = F.lit(z) * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    return agg.select(*keys, "n", "p", (F.col("p") - half).alias("lower"),
                      (F.col("p") + half).alias("upper"))


def ttest_two_sample(df: DataFrame, value: str, arm: Column, first: str, second: str,
                     by: str | Sequence[str] | None = None) -> DataFrame:
    """Pooled-variance two-sided t-test of ``first`` against ``second`` arm.

    Both arms' moments come from one conditional aggregation per group.
    """
    keys = _by(by)
    v = F.col(value).cast("double")
    a, b = F.when(arm == first, v), F.when(arm == second, v)
    agg = df.groupBy(*keys).agg(
        F.count(a).alias("n1"), F.count(b).alias("n2"), F.avg(a).alias("m1"),
        F.avg(b).alias("m2"), F.var_samp(a).alias("v1"), F.var_samp(b).alias("v2"))
    dof = F.col("n1") + F.col("n2") - 2
    sp2 = (F.coalesce((F.col("n1") - 1) * F.col("v1"), F.lit(0.0))
           + F.coalesce((F.col("n2") - 1) * F.col("v2"), F.lit(0.0))) / dof
    ok = (dof >= 1) & (F.col("n1") >= 1) & (F.col("n2") >= 1)
    ok = ok & (F.when(ok, sp2) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2"))
               / F.sqrt(sp2 * (1.0 / F.col("n1") + 1.0 / F.col("n2"))))
    out = agg.select(*keys, "n1", "n2", t.alias("t"), dof.cast("bigint").alias("df"))
    p = dist.student_t_p_two_sided(F.col("t"), F.col("df"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(), p)).withColumn(
        "reject", F.col("p") < 0.05)


def ttest_one_sample(df: DataFrame, value: str, mu: float,
                     by: str | Sequence[str] | None = None) -> DataFrame:
    """t = (mean − μ)/(s/√n), two-sided; NULL when n < 2 or s = 0."""
    keys = _by(by)
    v = F.col(value).cast("double")
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("s"))
    ok = (F.col("n") >= 2) & (F.col("s") > 0)
    t = F.when(ok, (F.col("mean") - F.lit(mu)) / (F.col("s") / F.sqrt(F.col("n"))))
    out = agg.select(*keys, "n", t.alias("t"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(),
                                      dist.student_t_p_two_sided(F.col("t"), F.col("n") - 1)))


def poisson_scores(df: DataFrame, count: str, lam: Column) -> DataFrame:
    """Adds ``pmf`` = P(X = k) and ``upper`` = P(X ≥ k) for X ~ Poisson(λ)."""
    return df.withColumn("_p", dist.poisson(F.col(count), lam)).select(
        *df.columns, F.col("_p.point").alias("pmf"), F.col("_p.tail").alias("upper"))


def normal_scores(df: DataFrame, value: str, by: str | Sequence[str]) -> DataFrame:
    """Per-group normal fit (mean, population deviation); each row gets
    ``lower`` = P(X ≤ x) and ``upper`` = 1 − lower.  Groups with a zero or
    undefined deviation drop."""
    keys = _by(by)
    v = F.col(value).cast("double")
    fit = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.avg(v).alias("_mu"), F.stddev_pop(v).alias("_sd"))
    fit = fit.where(F.col("_sd") > 0)
    out = df.join(fit, keys, "inner").withColumn(
        "lower", dist.normal_cdf(v, F.col("_mu"), F.col("_sd")))
    return out.withColumn("upper", 1.0 - F.col("lower")).drop("_mu", "_sd")


def generate_table(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows of uniform and normal draws, reproducible per seed."""
    return spark.range(n).select(
        "id", F.rand(seed).alias("uniform"), F.randn(seed + 1).alias("normal"))
