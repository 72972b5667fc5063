"""Supervised models on prepared feature tables.

Preparation is fitted on training rows only and stored as a small parameter
record (medians, means, deviations, category levels); applying it is a
projection that adds ``features`` (an array of doubles, in a fixed order)
and the MLlib vector ``vec``.  Estimators are MLlib's, so fitting runs as
distributed aggregations over the cached training table; only fitted
parameters reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.order import exact_quantiles
from quarry.operators.relational import row_number_within
from quarry.session import cut_lineage, right_size

SEED = 42


@dataclass
class Preparation:
    """Fitted preparation: impute, scale and one-hot, with training statistics."""

    numeric: list[str]
    categorical: str | None = None
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    levels: list[str] = field(default_factory=list)
    fill_level: str | None = None
    scale: bool = True
    drop_first: bool = False

    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str], categorical: str | None = None,
            scale: bool = True, drop_first: bool = False) -> "Preparation":
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in numeric])
        found = exact_quantiles(train.select(F.inline(pairs)), ["name"], "value", [0.5]).collect()  # a row per column
        medians = dict.fromkeys(numeric) | {r["name"]: r["quantiles"][0] for r in found}
        filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))
                                .alias(c) for c in numeric])
        st = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
        prep = cls(list(numeric), categorical, medians,
                   {c: st[f"m_{c}"] for c in numeric}, {c: st[f"s_{c}"] for c in numeric},
                   scale=scale, drop_first=drop_first)
        if categorical:
            counts = (train.where(F.col(categorical).isNotNull())
                      .groupBy(categorical).count().collect())  # one row per level
            prep.levels = sorted(r[categorical] for r in counts)
            if counts:
                prep.fill_level = sorted(counts, key=lambda r: (-r["count"],
                                                                r[categorical]))[0][categorical]
        return prep

    def columns(self) -> list[Column]:
        cols = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double"))
            if self.scale:
                m, s = self.means[c], self.stds[c]
                x = (x - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
            cols.append(x)
        if self.categorical:
            level = F.coalesce(F.col(self.categorical), F.lit(self.fill_level))
            keep = self.levels[1:] if self.drop_first else self.levels
            cols += [F.when(level == lv, 1.0).otherwise(0.0) for lv in keep]
        return cols

    def names(self) -> list[str]:
        keep = self.levels[1:] if self.drop_first else self.levels
        return list(self.numeric) + [f"{self.categorical}={lv}" for lv in keep]

    def apply(self, df: DataFrame) -> DataFrame:
        arr = F.array(*self.columns())
        return df.withColumn("features", arr).withColumn("vec", array_to_vector("features"))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    def save(self, spark, path: str) -> str:
        spark.createDataFrame([(self.to_json(),)], "preparation string") \
            .coalesce(1).write.mode("overwrite").json(path)
        return path

    @classmethod
    def load(cls, spark, path: str) -> "Preparation":
        return cls(**json.loads(spark.read.json(path).first().preparation))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5,
                     seed: int = SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1: rows of each label, in seeded hash order, are
    dealt round-robin, so every fold holds each label's share to within one
    row."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = row_number_within(hashed, label, ["_h", key], "_rn")
    return ranked.withColumn("fold", F.pmod(F.col("_rn") - 1, F.lit(k)).cast("int")) \
        .drop("_h", "_rn")


def cross_fitted(df: DataFrame, key: str, label: str, estimator, folds: int = 5, out: str = "probability",
                 seed: int = SEED) -> DataFrame:
    """Probability of label 1 for every row, from a model that never saw it.

    Rows with a label are dealt to ``folds`` with near-equal shares of each
    label, and each fold is scored by ``estimator`` fitted on the others; rows
    without one are scored by a fit on all that have one.  The estimator is a
    pipeline that holds the preparation too, so a fold never shapes the
    medians or levels it is scored with.  Where a training side lacks one of
    the labels, its share of label 1 is the score (one half without labels).
    """
    known = stratified_folds(df.where(F.col(label).isNotNull()), key, label, folds, seed)
    known = right_size(cut_lineage(known)).cache()
    sides = [(known.where(F.col("fold") != f), known.where(F.col("fold") == f)) for f in range(folds)]
    sides.append((known, df.where(F.col(label).isNull()).withColumn("fold", F.lit(None).cast("int"))))
    scored = None
    for train, rest in sides:
        n, ones = train.agg(F.count(F.lit(1)), F.sum(label)).first()
        if n and 0 < ones < n:
            part = positive_probability(estimator.fit(train).transform(rest)).select(*df.columns, F.col("p1").alias(out))
        else:
            part = rest.select(*df.columns, F.lit(ones / n if n else 0.5).alias(out))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def positive_probability(pred: DataFrame) -> DataFrame:
    """Adds ``p1`` = probability of class 1 from MLlib's probability vector."""
    return pred.withColumn("p1", vector_to_array("probability")[1])


def logistic(n_train: int, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression with the inverse strength ``C`` of the
    sum-of-losses objective; MLlib averages losses, hence 1/(C·n)."""
    return LogisticRegression(featuresCol="vec", labelCol="label", regParam=1.0 / (c * n_train),
                              elasticNetParam=0.0, standardization=False, maxIter=200,
                              tol=1e-9)


def bernoulli_nb() -> NaiveBayes:
    return NaiveBayes(featuresCol="bin", labelCol="label", modelType="bernoulli",
                      smoothing=1.0)


def decision_tree(max_depth: int = 10, min_leaf: int = 5) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="vec", labelCol="label", impurity="entropy",
                                  maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=SEED)


def random_forest(trees: int = 100, max_depth: int = 10, bootstrap: bool = True,
                  seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees,
                                  maxDepth=max_depth, bootstrap=bootstrap, seed=seed,
                                  featureSubsetStrategy="sqrt", maxMemoryInMB=1024,
                                  cacheNodeIds=True)


def mlp(n_features: int, hidden: Sequence[int] = (64, 32)) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label",
                                          layers=[n_features, *hidden, 2], seed=SEED,
                                          maxIter=200)


def linear_svc(n_train: int, c: float) -> LinearSVC:
    return LinearSVC(featuresCol="vec", labelCol="label", regParam=1.0 / (c * n_train),
                     maxIter=100, tol=1e-4, standardization=False)


def binarize(df: DataFrame, col: str = "features", out: str = "bin") -> DataFrame:
    """1 where the prepared feature is > 0, else 0."""
    return df.withColumn(out, array_to_vector(F.transform(
        F.col(col), lambda x: F.when(x > 0, 1.0).otherwise(0.0))))


def accuracy_cv(estimator, grid, train: DataFrame, folds: int = 5,
                parallelism: int = 4) -> tuple:
    """Cross-validated accuracy over a param grid on the ``fold`` column;
    returns (best model refitted on all rows, mean accuracy per candidate)."""
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                           metricName="accuracy")
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=ev,
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=SEED)
    model = cv.fit(train)
    return model.bestModel, list(model.avgMetrics)


def r2_cv(estimator, grid, train: DataFrame, folds: int = 3) -> tuple:
    """Cross-validated R² over a param grid, one fit at a time: linear fits are
    quick, and concurrent ones share the session's job properties."""
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2")
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=ev,
                        numFolds=folds, foldCol="fold", parallelism=1, seed=SEED)
    model = cv.fit(train)
    return model.bestModel, list(model.avgMetrics)


def grid(estimator, **params) -> list:
    b = ParamGridBuilder()
    for name, values in params.items():
        b = b.addGrid(estimator.getParam(name), list(values))
    return b.build()


def linear_regression(reg: float = 0.0, l1: float = 0.0) -> LinearRegression:
    return LinearRegression(featuresCol="vec", labelCol="label", regParam=reg,
                            elasticNetParam=l1, standardization=False, maxIter=500, tol=1e-10,
                            solver="normal" if l1 == 0.0 else "auto")


def forest_regressor(trees: int = 100) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="vec", labelCol="label", numTrees=trees,
                                 featureSubsetStrategy="all", maxDepth=10, seed=SEED,
                                 maxMemoryInMB=1024, cacheNodeIds=True)


def save_model(model, path: str) -> str:
    (model if isinstance(model, PipelineModel) else PipelineModel(stages=[model])) \
        .write().overwrite().save(path)
    return path

