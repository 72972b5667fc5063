"""Cleaning and feature preparation.

Anything with learned state is split into a *fit* step that aggregates the
training rows into a small parameter table (medians, means, levels) and an
*apply* step that is a plain projection, so test rows use training
statistics and applying never shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42


def hash_fraction(key: Column, seed: int = SEED) -> Column:
    """A uniform number in [0, 1) fixed by the key and the seed alone, so a
    row's side of a split never changes with reruns, partitioning or added
    rows."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) / 1_000_000.0


def split_label(key: Column, test: float = 0.2, seed: int = SEED) -> Column:
    return F.when(hash_fraction(key, seed) < test, "test").otherwise("train")


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2,
                     seed: int = SEED, accuracy: int = 10000) -> DataFrame:
    """Exactly round(test·n) rows of each label value go to 'test': those
    with the smallest seeded hash of ``key``.

    Labels are few and one may hold most rows, so no step gathers a label's
    rows in one task.  Approximate percentiles (rank error ≤ n/accuracy)
    bracket each label's cut-off hash in a narrow band; rows below the band
    are counted exactly, and only the band itself (about 4n/accuracy rows)
    is ranked by a window.
    """
    eps = 2.0 / accuracy
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.withColumn("_h", h)
    bounds = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_h", [max(0.0, test - eps), min(1.0, test + eps)], accuracy)
        .alias("_b"))
    rows = rows.join(bounds, label, "left").withColumns(
        {"_lo": F.col("_b")[0], "_hi": F.col("_b")[1]})
    below = rows.where(F.col("_h") < F.col("_lo")).groupBy(label).agg(
        F.count(F.lit(1)).alias("_below"))
    band = (rows.where((F.col("_h") >= F.col("_lo")) & (F.col("_h") <= F.col("_hi")))
            .join(below, label, "left")
            .withColumn("_r", F.coalesce(F.col("_below"), F.lit(0)) + F.row_number().over(
                Window.partitionBy(label).orderBy("_h", key)))
            .select(key, F.col("_r")))
    cut = F.round(F.col("_n") * test, 0)
    out = rows.join(band, key, "left")
    is_test = (F.col("_h") < F.col("_lo")) | (F.col("_r").isNotNull() & (F.col("_r") <= cut))
    return out.withColumn("split", F.when(is_test, "test").otherwise("train")).drop(
        "_h", "_n", "_b", "_lo", "_hi", "_r")


def standardize(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None,
                suffix: str = "_z") -> DataFrame:
    """(x − mean)/population deviation with statistics from ``fit`` (default
    ``df``); 0 where the deviation is 0; NULL stays NULL."""
    fit = df if fit is None else fit
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}")]
    params = fit.agg(*aggs).first()  # two numbers per column
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        m, s = F.lit(params[f"_m_{c}"]).cast("double"), F.lit(params[f"_s_{c}"]).cast("double")
        exprs.append(F.when(x.isNull(), F.lit(None).cast("double"))
                     .when(s > 0, (x - m) / s).otherwise(F.lit(0.0)).alias(c + suffix))
    return df.select(*df.columns, *exprs)


def median_exact(col: Column) -> Column:
    """Exact median (mean of the two middle values when even)."""
    return F.percentile(col.cast("double"), 0.5)


def encode_mapping(col: Column, codes: Mapping[str, int]) -> Column:
    """The code of each value that equals a key of ``codes`` exactly, else NULL."""
    out = F.lit(None).cast("int")
    for value, code in codes.items():
        out = F.when(col == value, code).otherwise(out)
    return out


def most_frequent(df: DataFrame, col: str):
    """The most frequent non-NULL value (the smallest among ties), or None."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).first()
    return None if row is None else row[0]


def one_hot_names(levels: Sequence[str], prefix: str) -> list[str]:
    """Column names ``prefix_<level lower-cased, non-alphanumerics as _>``;
    a name already taken gets ``_2``, ``_3``, ..."""
    names: list[str] = []
    for lv in levels:
        base = prefix + "_" + re.sub(r"[^0-9a-z]", "_", lv.lower())
        name, i = base, 2
        while name in names:
            name = f"{base}_{i}"
            i += 1
        names.append(name)
    return names


def one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str,
            drop_first: bool = True) -> DataFrame:
    """Indicator columns for fitted ``levels`` (sorted); the first dropped if
    asked; NULL or unseen values are all zeros."""
    keep = list(levels[1:] if drop_first else levels)
    names = one_hot_names(keep, prefix)
    return df.select(*[c for c in df.columns if c != col],
                     *[F.when(F.col(col) == lv, 1).otherwise(0).alias(n)
                       for lv, n in zip(keep, names)])
