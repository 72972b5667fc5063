import math

import numpy as np
import pytest

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators import kernel, models, trees
from quarry.plans import cards, churn, pricing
from conftest import data_root


@pytest.fixture(scope="module")
def split(spark, root):
    return churn.labelled_split(spark, root).toPandas()


def test_splits(spark, root, split):
    plain = churn.split_train_test(spark, root).toPandas()
    share = (plain.split == "test").mean()
    assert abs(share - 0.2) <= 0.02 + 1.0 / math.sqrt(len(plain))
    again = churn.split_train_test(spark, root).toPandas()
    assert plain.sort_values("customer_id").split.tolist() == \
        again.sort_values("customer_id").split.tolist()
    for label, g in split.groupby("churned"):
        assert (g.split == "test").sum() == round(len(g) * 0.2)


@pytest.fixture(scope="module")
def data(spark, root):
    return churn.churn_data(spark, root)


def _labels(split):
    return split.set_index("customer_id").churned


@pytest.mark.parametrize("name", ["logistic", "bernoulli", "tree", "forest", "svm", "mlp"])
def test_classifier_contract(data, split, name):
    fn = {"logistic": churn.logistic_scores, "bernoulli": churn.bernoulli_scores,
          "tree": churn.tree_scores, "forest": churn.forest_scores,
          "svm": churn.svm_scores, "mlp": churn.mlp_scores}[name]
    out = churn._out(fn(data)).toPandas()
    test_ids = set(split[split.split == "test"].customer_id)
    assert set(out.customer_id) == test_ids and len(out) == len(test_ids)
    assert out.probability.between(0, 1).all()
    assert (out.prediction == (out.probability >= 0.5).astype(int)).all()
    y = _labels(split).loc[out.customer_id].to_numpy()
    majority = max(y.mean(), 1 - y.mean())
    assert (out.prediction.to_numpy() == y).mean() >= majority - 1e-12


def test_knn_against_brute_force(spark, data, split):
    got = churn._out(churn.knn_scores(data)).toPandas().set_index("customer_id")
    rows = data.rows.select("customer_id", "split", "label", *churn.KNN_FEATURES).toPandas()
    train = rows[rows.split == "train"]
    feats = []
    for c in churn.KNN_FEATURES:
        mu, sd = train[c].astype(float).mean(), train[c].astype(float).std(ddof=0)
        feats.append(((rows[c].astype(float) - mu) / sd).fillna(0.0))
    x = np.column_stack(feats)
    is_train = (rows.split == "train").to_numpy()
    xt, ids_t, yt = x[is_train], rows.customer_id.to_numpy()[is_train], \
        rows.label.to_numpy()[is_train]
    for i in np.where(~is_train)[0][:60]:
        d = np.sqrt(((xt - x[i]) ** 2).sum(1))
        order = np.lexsort((ids_t, d))[:5]
        p = yt[order].mean()
        assert got.loc[rows.customer_id.iloc[i]].probability == pytest.approx(p)


def test_metrics_against_brute_force(spark, root, data):
    s = churn._test_with_labels(churn.logistic_scores(data)).toPandas()
    y, p, score = s.label.astype(int).to_numpy(), s.prediction.to_numpy(), s.probability
    cm = {(r.actual, r.predicted): r["count"] for r in churn.confusion_matrix(spark, root)
          .collect()}
    for a in (0, 1):
        for b in (0, 1):
            assert cm[(a, b)] == int(((y == a) & (p == b)).sum())
    pos, neg = score[y == 1].to_numpy(), score[y == 0].to_numpy()
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
        / (len(pos) * len(neg))
    auc = churn.roc_auc(spark, root).first()
    assert auc.auc == pytest.approx(want) and auc.positives == len(pos)
    rep = {r["class"]: r for r in churn.classification_report(spark, root).collect()}
    assert rep["accuracy"].precision == pytest.approx((y == p).mean())
    tp1 = ((y == 1) & (p == 1)).sum()
    r1 = tp1 / max(1, (y == 1).sum())
    assert rep["1"].recall == pytest.approx(r1)
    assert rep["weighted avg"].support == len(y)


def test_linear_regression_is_least_squares(spark, root):
    got = pricing.regress_linear(spark, root).toPandas().set_index("product_id")
    d = pricing.PriceData(spark, root)
    rows = d.rows.select("product_id", "split", "label", "features").toPandas()
    x = np.array(rows.features.tolist())
    x = np.column_stack([np.ones(len(x)), x])
    tr = (rows.split == "train").to_numpy()
    w, *_ = np.linalg.lstsq(x[tr], rows.label.to_numpy()[tr], rcond=None)
    pred = x[~tr] @ w
    np.testing.assert_allclose(got.loc[rows.product_id[~tr]].prediction.to_numpy(), pred,
                               rtol=1e-6, atol=1e-6)
    met = pricing.regression_metrics(spark, root).first()
    yt = rows.label.to_numpy()[~tr]
    assert met.r2 == pytest.approx(1 - ((yt - pred) ** 2).sum() / ((yt - yt.mean()) ** 2).sum(),
                                   rel=1e-6)


@pytest.mark.parametrize("job", [pricing.regress_ridge, pricing.regress_lasso,
                                 pricing.regress_forest])
def test_regularized_and_forest_beat_mean(spark, root, job):
    out = job(spark, root).toPandas()
    assert np.isfinite(out.prediction).all()
    err = ((out.price - out.prediction) ** 2).sum()
    assert err < ((out.price - out.price.mean()) ** 2).sum()


def test_tuning_tables(spark, root, monkeypatch):
    grid = churn.tune_grid(spark, root).toPandas()
    assert len(grid) == 6 and grid.best.sum() == 1
    best = grid[grid.best].iloc[0]
    assert best.mean_accuracy == grid.mean_accuracy.max()
    rnd = churn.tune_random(spark, root, draws=3).toPandas()
    assert len(rnd) == 3 and rnd.best.sum() == 1
    assert rnd.num_trees.between(100, 499).all() and rnd.max_depth.between(4, 16).all()


def test_leaderboards(spark, root):
    board = churn.model_leaderboard(spark, root).toPandas()
    assert sorted(board["rank"]) == list(range(1, len(board) + 1)) and board.best.sum() == 1
    loss = churn.loss_summary(spark, root).toPandas()
    assert set(loss.split) == {"train", "test"} and (loss.log_loss > 0).all()


def r_squared(rows):
    return 1 - ((rows.price - rows.prediction) ** 2).sum() / ((rows.price - rows.price.mean()) ** 2).sum()


@pytest.mark.parametrize("job", [pricing.regress_tree, pricing.regress_kernel])
def test_price_models_beat_the_mean(spark, job):
    root = data_root("sf0.1")
    rows = job(spark, root).toPandas()
    catalog = spark.read.parquet(f"{root}/product_catalog.parquet").toPandas()
    expected = set(pricing.regress_linear(spark, root).toPandas().product_id)
    assert set(rows.product_id) == expected and rows.product_id.is_unique and r_squared(rows) > 0.5
    if job is pricing.regress_tree:
        assert rows.prediction.between(float(catalog.price.min()), float(catalog.price.max())).all()
    alike = rows.merge(catalog.assign(n=catalog.product_name.str.len()), on="product_id")
    assert (alike.groupby(["cogs", "category_id", "n"]).prediction.nunique() == 1).all()


def test_kernel_fit_follows_a_curve(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(-3, 3, 900)
    y = np.sin(2 * x)
    noisy = np.where(rng.random(900) < 0.05, 40.0, y)  # a few wild values, which a squared loss would follow
    rows = spark.createDataFrame([([float(a)], float(b), i % 3) for i, (a, b) in enumerate(zip(x, noisy))],
                                 "features array<double>, label double, fold int")
    model, scores = kernel.fit_kernel_regression(rows, [kernel.Candidate(1.0, 0.05, g) for g in (0.001, 1.0)])
    assert len(scores) == 2
    fitted = kernel.fit_kernel_regression(rows, [kernel.Candidate(1.0, 0.05, 1.0)])[0]
    assert np.abs(fitted.predict(x[:, None]) - y).mean() < 0.1


def direct_tree(x, y, asked, depth, min_leaf):
    """Prediction by trying every split of every column."""
    best = None
    for c in range(x.shape[1]):
        for t in np.unique(x[:, c])[:-1]:
            left = x[:, c] <= t
            if depth and min(left.sum(), (~left).sum()) >= min_leaf:
                error = y[left].var() * left.sum() + y[~left].var() * (~left).sum()
                if best is None or error < best[0] - 1e-9:
                    above = x[~left, c].min()
                    best = error, c, (t + above) / 2
    if best is None or best[0] > y.var() * len(y) - 1e-6:
        return y.mean()
    left = x[:, best[1]] <= best[2]
    side = left if asked[best[1]] <= best[2] else ~left
    return direct_tree(x[side], y[side], asked, depth - 1, min_leaf)


@pytest.mark.parametrize("depth,min_leaf", [(None, 1), (None, 4), (3, 1), (0, 1)])
def test_tree_equals_direct_search(depth, min_leaf):
    rng = np.random.default_rng(2)
    x, asked = rng.integers(0, 50, (120, 2)).astype(float), rng.uniform(0, 50, (40, 2))
    y = x[:, 0] * 3 + rng.normal(size=120) + 20 * (x[:, 1] > 30)
    if min_leaf == 1 and depth is None:  # two rows part equally well by either column
        x, asked = x[:, :1], asked[:, :1]
    x, first = np.unique(x, axis=0, return_index=True)
    y = y[first]
    got = trees.grow_and_predict(x, y, np.ones(len(x)), asked, depth, min_leaf)
    assert got == pytest.approx([direct_tree(x, y, a, 99 if depth is None else depth, min_leaf) for a in asked])


def test_a_tree_deeper_than_thirty_levels(spark):
    # each value doubles the last, so the best split always cuts off the largest row alone
    rows = spark.createDataFrame([(i, [float(i)], 2.0 ** i) for i in range(60)] * 2, "id int, features array<double>, label double")
    for leaf_rows in (1_000, 20):  # in one task, and split by MLlib first
        got = trees.tree_predictions(rows, rows, "id", leaf_rows=leaf_rows).toPandas()
        assert len(got) == 120 and (got.prediction == got.label).all()


def test_card_churn_risk(spark, root):
    rows = cards.churn_risk(spark, root).toPandas()
    flags = spark.read.parquet(f"{root}/card_clients.parquet").toPandas()
    assert sorted(rows.client_id) == sorted(flags.client_id) and rows.probability.between(0, 1).all()
    known = rows[rows.label.notna()]
    rank, left = known.probability.rank(), known.label == 1
    assert (rank[left].sum() - left.sum() * (left.sum() + 1) / 2) / (left.sum() * (~left).sum()) > 0.85


def test_cross_fitting_never_shows_a_row_its_model(spark):
    class Memory:  # stands in for an estimator: remembers which keys it was fitted on
        def fit(self, train):
            seen = [r.id for r in train.select("id").collect()]
            return type("M", (), {"transform": lambda _, df: df.withColumn("probability", array_to_vector(F.array(
                F.lit(0.0), F.col("id").isin(seen).cast("double"))))})()

    df = spark.createDataFrame([(i, None if i % 5 == 0 else int(i % 4 == 0)) for i in range(100)], "id int, label int")
    out = models.cross_fitted(df, "id", "label", Memory()).toPandas()
    assert sorted(out.id) == list(range(100)) and (out.probability == 0).all()
    one_kind = models.cross_fitted(df.where("label = 0 OR label IS NULL"), "id", "label", Memory()).toPandas()
    assert (one_kind.probability == 0).all()
    assert (models.cross_fitted(df.where("label IS NULL"), "id", "label", Memory()).toPandas().probability == 0.5).all()
