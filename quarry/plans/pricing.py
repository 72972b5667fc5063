"""Product price models over ``product_catalog``.

Rows are products with a known cost and category; the target is the list
price, the features are cost, the category (one-hot, first level as the
baseline) and the length of the product name.  Products split 80/20 by a
seeded hash of their id; models train on one side and predict the other.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation as ev
from quarry.operators import models as m
from quarry.operators.kernel import Candidate, fit_kernel_regression
from quarry.operators.prep import hash_fraction, split_label
from quarry.operators.stats import _by
from quarry.operators.trees import tree_predictions
from quarry.session import cut_lineage, right_size, work_path
from quarry.sources import files
from quarry.sources.tables import Tables

SEED = 42
NUMERIC = ["cogs", "name_length"]
RIDGE_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0)
LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0)


def price_rows(t: Tables) -> DataFrame:
    p = t.product_catalog.where(F.col("cogs").isNotNull() & F.col("category_id").isNotNull())
    return p.select("product_id", F.col("price").cast("double").alias("label"),
                    F.col("cogs").cast("double").alias("cogs"),
                    F.char_length("product_name").cast("double").alias("name_length"),
                    F.lpad(F.col("category_id").cast("string"), 10, "0").alias("category"),
                    split_label(F.col("product_id"), 0.2, SEED).alias("split"),
                    F.floor(hash_fraction(F.col("product_id"), SEED + 1) * 3).cast("int")
                    .alias("fold"))


class PriceData:
    def __init__(self, spark: SparkSession, root: str):
        rows = cut_lineage(price_rows(Tables(spark, root)))
        train = rows.where(F.col("split") == "train")
        self.prep = m.Preparation.fit(train, NUMERIC, "category", scale=False, drop_first=True)
        self.rows = right_size(cut_lineage(self.prep.apply(rows))).cache()
        self.n_train = train.count()
        self.label_sd = train.agg(F.stddev_pop("label")).first()[0] or 1.0

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def _predictions(model, d: PriceData) -> DataFrame:
    return model.transform(d.test).select("product_id", F.col("label").alias("price"),
                                          "prediction")


def fit_linear(d: PriceData):
    return m.linear_regression().fit(d.train)


def fit_ridge(d: PriceData):
    """L2 regression, alpha by 3-fold R²; alpha is scaled to MLlib's
    mean-loss objective with its standardized label."""
    est = m.linear_regression(1.0, 0.0)
    grid = m.grid(est, regParam=[a * d.label_sd / d.n_train for a in RIDGE_ALPHAS])
    best, _ = m.r2_cv(est, grid, d.train)
    return best


def fit_lasso(d: PriceData):
    est = m.linear_regression(1.0, 1.0)
    grid = m.grid(est, regParam=list(LASSO_ALPHAS))
    best, _ = m.r2_cv(est, grid, d.train)
    return best


def fit_forest(d: PriceData):
    return m.forest_regressor(100).fit(d.train)


def regress_linear(spark: SparkSession, root: str) -> DataFrame:
    d = PriceData(spark, root)
    return _predictions(fit_linear(d), d)


def regress_ridge(spark: SparkSession, root: str) -> DataFrame:
    d = PriceData(spark, root)
    return _predictions(fit_ridge(d), d)


def regress_lasso(spark: SparkSession, root: str) -> DataFrame:
    d = PriceData(spark, root)
    return _predictions(fit_lasso(d), d)


def regress_forest(spark: SparkSession, root: str) -> DataFrame:
    d = PriceData(spark, root)
    return _predictions(fit_forest(d), d)


def regress_tree(spark: SparkSession, root: str, depths=(3, 6, None), leaves=(1, 3), folds: int = 3) -> DataFrame:
    """Regression tree, depth and leaf size chosen by mean R² over the folds."""
    d = PriceData(spark, root)

    found = None
    for depth, leaf, fold in itertools.product(depths, leaves, range(folds)):
        part = tree_predictions(d.train.where(F.col("fold") != fold), d.train.where(F.col("fold") == fold),
                                "product_id", depth, leaf)
        part = part.select(F.lit(f"{depth} {leaf}").alias("tried"), F.lit(fold).alias("fold"), "label", "prediction")
        found = part if found is None else found.unionByName(part)
    spread = F.var_pop("label") * F.count("label")
    r2 = 1 - F.try_divide(F.sum((F.col("label") - F.col("prediction")) ** 2), spread)
    scores = {r["tried"]: r["r2"] for r in found.groupBy("tried", "fold").agg(r2.alias("r2"))
              .groupBy("tried").agg(F.avg("r2").alias("r2")).collect()}
    depth, leaf = max(itertools.product(depths, leaves), key=lambda c: scores.get(f"{c[0]} {c[1]}") or 0.0)
    return tree_predictions(d.train, d.test, "product_id", depth, leaf).select(
        "product_id", F.col("label").alias("price"), "prediction")


def regress_kernel(spark: SparkSession, root: str, costs=(0.1, 1.0, 10.0), epsilons=(0.01, 0.1)) -> DataFrame:
    """Support-vector regression with a radial kernel, tuned by mean R² over the folds.

    Numbers and the price itself are standardized.  The kernel's reach is one
    over the number of features, or that over the variance of their values.
    """
    rows = cut_lineage(price_rows(Tables(spark, root)))
    train = rows.where(F.col("split") == "train")
    prep = m.Preparation.fit(train, NUMERIC, "category")
    rows = right_size(cut_lineage(prep.apply(rows))).cache()
    train = rows.where(F.col("split") == "train")
    mean, sd = train.agg(F.avg("label"), F.stddev_pop("label")).first()
    sd = sd or 1.0
    f = len(prep.names())
    variance = train.select(F.explode("features").alias("x")).agg(F.var_pop("x")).first()[0] or 1.0
    candidates = [Candidate(c, e, g) for c in costs for e in epsilons for g in (1 / f, 1 / (f * variance))]
    scaled = train.withColumn("label", (F.col("label") - mean) / sd)
    model, _ = fit_kernel_regression(scaled, candidates)
    return rows.where(F.col("split") == "test").select(
        "product_id", F.col("label").alias("price"), (model.column(F.col("features")) * sd + mean).alias("prediction"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.regression_metrics(regress_linear(spark, root), "price", "prediction")


def simple_regression(df: DataFrame, x: str, y: str, by=None) -> DataFrame:
    """Per group: n, slope = cov(x, y)/var(x), intercept; NULL when var(x) = 0."""
    keys = _by(by)
    pairs = df.select(*keys, F.col(x).cast("double").alias("x"),
                      F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    out = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                   F.covar_pop("x", "y").alias("_c"),
                                   F.var_pop("x").alias("_v"), F.avg("x").alias("_mx"),
                                   F.avg("y").alias("_my"))
    slope = F.when(F.col("_v") > 0, F.col("_c") / F.col("_v"))
    return out.select(*keys, "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def regress_simple(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = t.order_lines.join(t.product_catalog.select("product_id", "price", "category_id"),
                              "product_id")
    return simple_regression(rows, "price", "price_per_unit", "category_id")


def _pipeline(kind: str, n_train: int, label_sd: float) -> tuple:
    """An MLlib pipeline whose category encoding is refitted on every
    training fold, with its parameter grid."""
    idx = StringIndexer(inputCol="category", outputCol="cat_idx", stringOrderType="alphabetAsc",
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["cat_idx"], outputCols=["cat_vec"], dropLast=True,
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMERIC, outputCol="num")
    if kind == "pca":
        scaler = StandardScaler(inputCol="num", outputCol="num_z", withMean=True, withStd=True)
        pca = PCA(k=len(NUMERIC), inputCol="num_z", outputCol="num_pc")
        assemble = VectorAssembler(inputCols=["num_pc", "cat_vec"], outputCol="vec")
        stages = [idx, ohe, num, scaler, pca, assemble]
    else:
        stages = [idx, ohe, num, VectorAssembler(inputCols=["num", "cat_vec"], outputCol="vec")]
    if kind == "forest":
        est = m.forest_regressor(100)
        return Pipeline(stages=stages + [est]), None
    if kind == "ridge":
        est = m.linear_regression(1.0, 0.0)
        return Pipeline(stages=stages + [est]), m.grid(
            est, regParam=[a * label_sd / n_train for a in RIDGE_ALPHAS])
    if kind == "lasso":
        est = m.linear_regression(1.0, 1.0)
        return Pipeline(stages=stages + [est]), m.grid(est, regParam=list(LASSO_ALPHAS))
    return Pipeline(stages=stages + [m.linear_regression()]), None


def price_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fit linear, ridge, lasso, principal-component and forest price models
    (encodings refitted inside each training fold), rank them by test R² and
    save the best fitted pipeline."""
    rows = right_size(cut_lineage(price_rows(Tables(spark, root)))).cache()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    n_train = train.count()
    label_sd = train.agg(F.stddev_pop("label")).first()[0] or 1.0
    fitted, metrics = {}, None
    for kind in ("linear", "ridge", "lasso", "pca", "forest"):
        pipe, grid = _pipeline(kind, n_train, label_sd)
        if grid:
            model, _ = m.r2_cv(pipe, grid, train)
        else:
            model = pipe.fit(train)
        fitted[kind] = model
        part = ev.regression_metrics(model.transform(test), "label", "prediction").select(
            F.lit(kind).alias("model"), "r2", "rmse", "mae")
        metrics = part if metrics is None else metrics.unionByName(part)
    board = ev.rank_models(metrics, "r2")
    out = work_path(spark, "price-models")
    files.table_sink(board, f"{out}/leaderboard")
    board = spark.read.parquet(f"{out}/leaderboard")
    m.save_model(fitted[board.where(F.col("rank") == 1).first().model], f"{out}/best_model")
    return board.select("model", "r2", "rmse", "mae", "rank")
