"""Churn modelling for marketplace shoppers.

``customer_features`` turns the order history before a cut-off date into one
row per shopper with a churn label.  Every classifier trains on the training
side of a label-stratified split and scores each test shopper; preparation
(imputation, scaling, one-hot state) is fitted on training rows only.  The
prepared table is checkpointed once per job so repeated fits (searches,
cross-validation) read it instead of recomputing the feature joins.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import norm_key
from quarry.operators import evaluation as ev
from quarry.operators import forests
from quarry.operators import models as m
from quarry.operators.nearby import nearby_top_k
from quarry.operators.prep import split_label, stratified_split
from quarry.plans import sales
from quarry.session import cut_lineage, right_size, staged, work_path
from quarry.sources import files
from quarry.sources.tables import Tables

AS_OF = sales.AS_OF
CHURN_MONTHS = 6
NUMERIC = ["tenure_days", "order_count", "spend", "avg_order"]
KNN_FEATURES = ["tenure_days", "order_count", "spend"]
SEED = 42


def _add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic; the day is clamped to the month's length."""
    y, mth = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, mth + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def cutoff_date(as_of: dt.date = AS_OF, months: int = CHURN_MONTHS) -> dt.date:
    return _add_months(as_of, -months)


def customer_features_table(t: Tables, as_of: dt.date = AS_OF,
                            months: int = CHURN_MONTHS) -> DataFrame:
    """One row per shopper: tenure, orders and spend before the cut-off,
    average order, normalized state and the churn label (ordered before the
    cut-off and not since)."""
    cutoff = F.lit(cutoff_date(as_of, months))
    lines = sales.sales_lines(t.order_lines, t.order_headers).where(
        F.col("order_date") < cutoff)
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.sum("total_sales").alias("rev"))
    history = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("rev").cast(sales.REVENUE).alias("spend"))
    activity = t.order_headers.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.max(F.col("order_date") < cutoff).alias("_before"),
        F.max(F.col("order_date") >= cutoff).alias("_after"))
    s = t.shoppers.select("customer_id", "registered_on", "state")
    joined = s.join(history, "customer_id", "left").join(activity, "customer_id", "left")
    count = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    spend = F.coalesce(F.col("spend"), F.lit(0).cast(sales.REVENUE)).cast(sales.REVENUE)
    return joined.select(
        "customer_id",
        F.datediff(cutoff, F.col("registered_on")).cast("int").alias("tenure_days"),
        count.alias("order_count"), spend.alias("spend"),
        F.when(count > 0, spend.cast("double") / count).alias("avg_order"),
        norm_key(F.col("state")).alias("state"),
        F.when(F.coalesce(F.col("_before"), F.lit(False))
               & ~F.coalesce(F.col("_after"), F.lit(False)), 1).otherwise(0)
        .cast("int").alias("churned"))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return customer_features_table(Tables(spark, root))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).shoppers.select(
        "customer_id", split_label(F.col("customer_id"), 0.2, SEED).alias("split"))


def labelled_split(spark: SparkSession, root: str) -> DataFrame:
    feats = staged(customer_features(spark, root), "features")  # the split reads them several times
    return stratified_split(feats, "customer_id", "churned", 0.2, SEED)


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    return labelled_split(spark, root).select("customer_id", "churned", "split")


@dataclass
class ChurnData:
    """Prepared churn rows: ``customer_id, label, split, features, vec, fold``."""

    prep: m.Preparation
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def churn_data(spark: SparkSession, root: str) -> ChurnData:
    rows = labelled_split(spark, root).withColumn("label", F.col("churned").cast("double"))
    rows = cut_lineage(rows)
    prep = m.Preparation.fit(rows.where(F.col("split") == "train"), NUMERIC, "state")
    prepared = prep.apply(rows)
    train = m.stratified_folds(prepared.where(F.col("split") == "train"), "customer_id",
                               "label", 5, SEED)
    test = prepared.where(F.col("split") == "test").withColumn("fold", F.lit(-1))
    return ChurnData(prep, right_size(cut_lineage(train.unionByName(test))).cache())


def _scored(pred: DataFrame) -> DataFrame:
    """customer_id, prediction (p ≥ 0.5), probability of churn, label, split."""
    p1 = vector_to_array("probability")[1]
    return pred.select("customer_id", (p1 >= 0.5).cast("int").alias("prediction"),
                       p1.alias("probability"), "label", "split")


def _out(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("split") == "test").select("customer_id", "prediction",
                                                         "probability")


def fit_logistic(d: ChurnData):
    n = d.train.count()
    return m.logistic(n, 1.0).fit(d.train)


def logistic_scores(d: ChurnData) -> DataFrame:
    return _scored(fit_logistic(d).transform(d.rows))


def bernoulli_scores(d: ChurnData) -> DataFrame:
    rows = m.binarize(d.rows)
    model = m.bernoulli_nb().fit(rows.where(F.col("split") == "train"))
    return _scored(model.transform(rows))


def tree_scores(d: ChurnData, depths=(2, 4, 6, 8, 10)) -> DataFrame:
    """Entropy tree with at least 5 rows per leaf; the depth (at most 10) is
    chosen by 5-fold accuracy, since a full-depth tree overfits."""
    est = m.decision_tree(max(depths), 5)
    best, _ = m.accuracy_cv(est, m.grid(est, maxDepth=list(depths)), d.train)
    return _scored(best.transform(d.rows))


def forest_scores(d: ChurnData, trees: int = 200, max_depth: int = 10) -> DataFrame:
    return _scored(m.random_forest(trees, max_depth, True).fit(d.train).transform(d.rows))


def mlp_scores(d: ChurnData, iterations=(5, 20, 100)) -> DataFrame:
    """Dense network with hidden layers 64 and 32.  MLlib's perceptron has no
    weight penalty, so the number of optimizer iterations (early stopping)
    is chosen by 5-fold accuracy."""
    est = m.mlp(len(d.prep.names()))
    best, _ = m.accuracy_cv(est, m.grid(est, maxIter=list(iterations)), d.train)
    return _scored(best.transform(d.rows))


def svm_scores(d: ChurnData, cs=(0.1, 1.0, 10.0)) -> DataFrame:
    """Linear SVM with C chosen by 5-fold accuracy, then Platt scaling: a
    one-feature logistic regression on the training margins turns margins
    into probabilities."""
    n = d.train.count()
    est = m.linear_svc(n, 1.0)
    grid = m.grid(est, regParam=[1.0 / (c * n) for c in cs])
    best, _ = m.accuracy_cv(est, grid, d.train)
    margins = best.transform(d.rows).withColumn(
        "margin", array_to_vector(F.array(vector_to_array("rawPrediction")[1]))) \
        .drop("rawPrediction", "probability", "prediction")
    platt = LogisticRegression(featuresCol="margin", labelCol="label", regParam=0.0)
    calib = platt.fit(margins.where(F.col("split") == "train"))
    return _scored(calib.transform(margins))


def knn_scores(d: ChurnData, k: int = 5) -> DataFrame:
    """Majority vote of the k nearest training shoppers on standardized
    tenure, order count and spend (training statistics, NULL as 0); ties by
    customer id.  Scores the test shoppers, by an exact search of nearby points."""
    st = d.train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in KNN_FEATURES],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")
                       for c in KNN_FEATURES]).first()
    cols = []
    for c in KNN_FEATURES:
        mu, sd = st[f"m_{c}"], st[f"s_{c}"]
        z = (F.col(c).cast("double") - F.lit(mu)) / F.lit(sd) if sd else F.lit(0.0)
        cols.append(F.coalesce(z, F.lit(0.0)))
    pts = d.rows.select("customer_id", "label", "split", F.array(*cols).alias("vec"))
    index = pts.where(F.col("split") == "train").select(F.col("customer_id").alias("id"), "vec")
    queries = pts.where(F.col("split") == "test").select(F.col("customer_id").alias("id"), "vec")
    hits = nearby_top_k(queries, index, k, len(KNN_FEATURES))
    labels = pts.select(F.col("customer_id").alias("vec_id"), F.col("label").alias("_y"))
    votes = hits.join(labels, "vec_id").groupBy("query_id").agg(
        F.avg("_y").alias("probability"))
    return (votes.join(pts.select(F.col("customer_id").alias("query_id"), "label", "split"),
                       "query_id")
            .select(F.col("query_id").alias("customer_id"),
                    (F.col("probability") > 0.5).cast("int").alias("prediction"),
                    "probability", "label", "split"))


def classify_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _out(logistic_scores(churn_data(spark, root)))


def classify_bernoulli_nb(spark: SparkSession, root: str) -> DataFrame:
    return _out(bernoulli_scores(churn_data(spark, root)))


def classify_knn(spark: SparkSession, root: str) -> DataFrame:
    return _out(knn_scores(churn_data(spark, root)))


def classify_tree(spark: SparkSession, root: str) -> DataFrame:
    return _out(tree_scores(churn_data(spark, root)))


def classify_forest(spark: SparkSession, root: str) -> DataFrame:
    return _out(forest_scores(churn_data(spark, root)))


def classify_svm(spark: SparkSession, root: str) -> DataFrame:
    return _out(svm_scores(churn_data(spark, root)))


def classify_mlp(spark: SparkSession, root: str) -> DataFrame:
    return _out(mlp_scores(churn_data(spark, root)))


# ------------------------------------------------------------------ tuning

def tune_grid(spark: SparkSession, root: str) -> DataFrame:
    """Exhaustive 5-fold search of forest depth and tree count."""
    d = churn_data(spark, root)
    depths, trees = [4, 8, 12], [50, 100]
    est = m.random_forest(50, 4, True)
    grid = [{est.maxDepth: md, est.numTrees: nt} for md in depths for nt in trees]
    _, scores = m.accuracy_cv(est, grid, d.train)
    rows = [(md, nt, float(s)) for (md, nt), s in
            zip([(md, nt) for md in depths for nt in trees], scores)]
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    return spark.createDataFrame(
        [(md, nt, s, (md, nt) == best[:2]) for md, nt, s in rows],
        "max_depth int, num_trees int, mean_accuracy double, best boolean")


def random_draws(n: int = 30, seed: int = SEED) -> list[tuple[int, int, bool]]:
    """Seeded forest settings: (numTrees in [100, 499], maxDepth in 4..16,
    bootstrap)."""
    rng = random.Random(seed)
    return [(rng.randint(100, 499), rng.randint(4, 16), rng.random() < 0.5) for _ in range(n)]


def tune_random(spark: SparkSession, root: str, draws: int = 30, parallelism: int = 5) -> DataFrame:
    """Thirty seeded random draws of forest settings, 5-fold; the best is
    refitted on all training rows and saved.

    Each fold trains one forest with and one without bootstrap, as large as
    the largest draw; every draw is scored on its share of those trees."""
    d = churn_data(spark, root)
    settings = random_draws(draws)

    def fold_scores(task: tuple[int, bool]) -> dict[int, float]:
        fold, bootstrap = task
        chosen = [i for i, s in enumerate(settings) if s[2] == bootstrap]
        sizes = [settings[i][:2] for i in chosen]
        model = m.random_forest(max(n for n, _ in sizes), max(depth for _, depth in sizes), bootstrap).fit(
            d.train.where(F.col("fold") != fold))
        held_out = d.train.where(F.col("fold") == fold)
        return dict(zip(chosen, forests.setting_accuracies(forests.forest_nodes(model, spark), held_out, sizes)))

    tasks = [(fold, bootstrap) for fold in range(5) for bootstrap in sorted({s[2] for s in settings})]
    with ThreadPoolExecutor(parallelism) as pool:  # each task gets job properties of its own
        running = [pool.submit(inheritable_thread_target(spark)(fold_scores), task) for task in tasks]
        found = [r.result() for r in running]
    scores = [sum(f[i] for f in found if i in f) / 5 for i in range(len(settings))]
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    m.save_model(m.random_forest(*settings[best]).fit(d.train), f"{work_path(spark, 'tuned-forest')}/model")
    return spark.createDataFrame(
        [(i, nt, md, bs, float(scores[i]), i == best)
         for i, (nt, md, bs) in enumerate(settings)],
        "draw int, num_trees int, max_depth int, bootstrap boolean, mean_accuracy double, "
        "best boolean")


# ------------------------------------------------------------------ evaluation

def _test_with_labels(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("split") == "test")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    s = _test_with_labels(logistic_scores(churn_data(spark, root)))
    return ev.confusion_matrix(s, "label", "prediction")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    s = _test_with_labels(logistic_scores(churn_data(spark, root)))
    return ev.classification_report(s, "label", "prediction")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    s = _test_with_labels(logistic_scores(churn_data(spark, root)))
    return ev.roc_auc(s, "label", "probability")


def _all_scores(d: ChurnData) -> dict[str, DataFrame]:
    return {"logistic": logistic_scores(d), "bernoulli_nb": bernoulli_scores(d),
            "knn": knn_scores(d), "tree": tree_scores(d), "forest": forest_scores(d)}


def _union(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        part = df.withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    preds = _union(_all_scores(churn_data(spark, root))).where(F.col("split") == "test")
    acc = preds.groupBy("model").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    ranked = ev.rank_models(acc, "accuracy")
    return ranked.select("model", "accuracy", "rank", (F.col("rank") == 1).alias("best"))


def loss_summary(spark: SparkSession, root: str) -> DataFrame:
    d = churn_data(spark, root)
    frames = {"logistic": logistic_scores(d), "bernoulli_nb": bernoulli_scores(d),
              "tree": tree_scores(d), "forest": forest_scores(d), "mlp": mlp_scores(d)}
    return ev.log_loss_summary(_union(frames), ["model", "split"], "label", "probability",
                               "prediction").select("model", "split", "n", "log_loss",
                                                    "accuracy")


def churn_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Tune tree and forest depth by 5-fold accuracy, fit all five models on
    the training shoppers, rank them on the test shoppers, save the best
    model and write the leaderboard."""
    d = churn_data(spark, root)
    tree_est = m.decision_tree(10, 5)
    tree_best, _ = m.accuracy_cv(tree_est, m.grid(tree_est, maxDepth=[4, 8, 10]), d.train)
    forest_est = m.random_forest(100, 10, True)
    forest_best, _ = m.accuracy_cv(forest_est, m.grid(forest_est, maxDepth=[6, 10]), d.train)
    binary = m.binarize(d.rows)
    fitted = {"logistic": fit_logistic(d), "tree": tree_best, "forest": forest_best,
              "bernoulli_nb": m.bernoulli_nb().fit(binary.where(F.col("split") == "train"))}
    scores = {name: _scored(model.transform(binary if name == "bernoulli_nb" else d.rows))
              for name, model in fitted.items()}
    scores["knn"] = knn_scores(d)
    rows = None
    for name, s in scores.items():
        test = s.where(F.col("split") == "test")
        part = ev.binary_scores(test, "label", "prediction", "probability").select(
            F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1",
            F.col("auc").alias("roc_auc"))
        rows = part if rows is None else rows.unionByName(part)
    board = ev.rank_models(rows, "accuracy")
    out = work_path(spark, "churn-models")
    files.table_sink(board, f"{out}/leaderboard")
    board = spark.read.parquet(f"{out}/leaderboard")
    best = board.where(F.col("rank") == 1).first().model
    if best in fitted:
        m.save_model(fitted[best], f"{out}/best_model")
    else:  # nearest neighbours: the model is its training table
        files.table_sink(d.train.select("customer_id", "features", "label"),
                         f"{out}/best_model")
    d.prep.save(spark, f"{out}/preparation")
    return board.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "rank")
