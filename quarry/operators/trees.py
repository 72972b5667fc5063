"""Regression trees without a limit on depth.

MLlib's trees stop at 30 levels and send every level through the driver.  Here
MLlib splits only what is too large for one task, a few levels at a time, until
every leaf is small enough; a task then splits on for as long as a split helps.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import staged

TOP = 6  # levels that MLlib splits at a time
LEAF_ROWS = 50_000  # different rows that one task finishes


def best_split(x: np.ndarray, y: np.ndarray, w: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """Column and threshold (rows at most it go left) with the least squared error, if any lowers it."""
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    weight, total = np.cumsum(w[order], axis=0), np.cumsum((w * y)[order], axis=0)
    left, right = weight[:-1], weight[-1] - weight[:-1]
    gain = total[:-1] ** 2 / left + (total[-1] - total[:-1]) ** 2 / right - total[-1] ** 2 / weight[-1]
    gain[(values[1:] == values[:-1]) | (left < min_leaf) | (right < min_leaf)] = 0
    row, column = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[row, column] <= 1e-9 * max(1.0, float((w * y * y).sum())):
        return None
    middle = (values[row, column] + values[row + 1, column]) / 2
    return int(column), float(middle if middle < values[row + 1, column] else values[row, column])


def grow_and_predict(x: np.ndarray, y: np.ndarray, w: np.ndarray, asked: np.ndarray, depth: int | None,
                     min_leaf: int) -> np.ndarray:
    """Predictions for ``asked`` from a tree grown on weighted rows until no split helps.

    The rows asked about walk down while the tree grows, so it is never stored.
    """
    out = np.zeros(len(asked))
    todo = [(np.arange(len(x)), np.arange(len(asked)), math.inf if depth is None else depth)]
    while todo:
        rows, who, left = todo.pop()
        if not len(who):
            continue
        split = best_split(x[rows], y[rows], w[rows], min_leaf) if len(rows) > 1 and left else None
        if split is None:
            out[who] = np.clip(np.average(y[rows], weights=w[rows]), y[rows].min(), y[rows].max())
            continue
        column, threshold = split
        for side in (True, False):
            todo.append((rows[(x[rows, column] <= threshold) == side],
                         who[(asked[who, column] <= threshold) == side], left - 1))
    return out


def _finished(train: DataFrame, asked: DataFrame, key: str, depth: int | None, min_leaf: int) -> DataFrame:
    """Predictions where each ``leaf`` is small enough for one task."""

    def finish(have: pd.DataFrame, want: pd.DataFrame) -> pd.DataFrame:
        if not len(want):
            return pd.DataFrame({key: [], "label": [], "prediction": []})
        found = grow_and_predict(np.vstack(have["features"]), have["label"].to_numpy(), have["weight"].to_numpy(),
                                 np.vstack(want["asked"]), depth, min_leaf)
        return pd.DataFrame({key: want[key], "label": want["actual"], "prediction": found})

    kind = asked.schema[key].dataType.simpleString()
    return (train.select("leaf", "features", "label", "weight").groupBy("leaf")
            .cogroup(asked.select(F.col("leaf").alias("at"), F.col(key).alias(key), F.col("features").alias("asked"),
                                  F.col("label").alias("actual")).groupBy("at"))  # own names: it may be the same table
            .applyInPandas(finish, f"`{key}` {kind}, label double, prediction double"))


def tree_predictions(train: DataFrame, asked: DataFrame, key: str, depth: int | None = None,
                     min_leaf: int = 1, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``key``, ``label`` and ``prediction`` for the rows of ``asked``.

    Both tables have ``features``, an array of doubles, and ``label``.
    Training rows with equal features count as one with their mean label, so
    repeated rows never fill a leaf.  ``depth`` None splits without a limit.
    """
    seen = train.groupBy("features").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    found, todo = [], [(seen, asked.select(key, "features", "label"), depth)]
    while todo:
        rows, others, left = todo.pop()
        if rows.count() <= leaf_rows:
            found.append(_finished(rows.withColumn("leaf", F.lit(0.0)), others.withColumn("leaf", F.lit(0.0)),
                                   key, left, min_leaf))
            continue
        tree = DecisionTreeRegressor(featuresCol="vec", labelCol="label", weightCol="weight", seed=42, maxBins=256,
                                     maxDepth=TOP if left is None else min(TOP, left),
                                     minInstancesPerNode=min_leaf, leafCol="leaf").fit(_with_vector(rows))
        sides = [staged(tree.transform(_with_vector(side)).drop("vec"), "leaves") for side in (rows, others)]
        if tree.numNodes == 1 or (left is not None and left <= TOP):
            found.append(sides[1].select(key, "label", "prediction"))
            continue
        sides, left = [side.drop("prediction") for side in sides], None if left is None else left - TOP
        large = [r["leaf"] for r in sides[0].groupBy("leaf").count().where(F.col("count") > leaf_rows).collect()]
        found.append(_finished(*[side.where(~F.col("leaf").isin(large)) for side in sides], key, left, min_leaf))
        todo += [(*[side.where(F.col("leaf") == leaf).drop("leaf") for side in sides], left) for leaf in large]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features"))
