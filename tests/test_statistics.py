import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import distributions as dist
from quarry.operators import stats
from quarry.plans import statistics as st
from quarry.plans import statistics_sql as q
from conftest import assert_same_rows, rows_of

CASES = [
    (st.profile_table, q.PROFILE_TABLE_SQL),
    (st.describe_numeric, q.DESCRIBE_NUMERIC_SQL),
    (st.central_tendency, q.CENTRAL_TENDENCY_SQL),
    (st.dispersion, q.DISPERSION_SQL),
    (st.quantiles, q.QUANTILES_SQL),
    (st.box_summary, q.BOX_SUMMARY_SQL),
    (st.shape_moments, q.SHAPE_MOMENTS_SQL),
    (st.frequency_table, q.FREQUENCY_TABLE_SQL),
    (st.histogram, q.HISTOGRAM_SQL),
    (st.density_curve, q.DENSITY_CURVE_SQL),
    (st.covariance_correlation, q.COVARIANCE_CORRELATION_SQL),
    (st.correlation_matrix, q.CORRELATION_MATRIX_SQL),
    (st.proportion_interval, q.PROPORTION_INTERVAL_SQL),
    (st.score_counts, q.SCORE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root, tol=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root, tol=1e-7)


def _t_pdf(x, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return c * (1 + x * x / df) ** (-(df + 1) / 2)


@pytest.mark.parametrize("t,df", [(2.0, 10), (0.5, 3), (3.1, 1), (1.2, 250), (-2.5, 7)])
def test_t_p_value_against_integration(t, df):
    # two-sided tail by Simpson integration of the density from 0 to |t|
    xs = np.linspace(0.0, abs(t), 20001)
    ys = np.array([_t_pdf(x, df) for x in xs])
    h = xs[1] - xs[0]
    central = h / 3 * (ys[0] + ys[-1] + 4 * ys[1:-1:2].sum() + 2 * ys[2:-1:2].sum())
    assert dist.t_two_sided_p(t, df) == pytest.approx(1 - 2 * central, abs=1e-9)


@pytest.mark.parametrize("df,want", [(1, 12.706204736174698), (9, 2.2621571627409915),
                                     (30, 2.0422724563012373)])
def test_t_quantile_known_values(df, want):
    assert dist.t_quantile(0.975, df) == pytest.approx(want, rel=1e-10)


def test_mean_interval_and_ttests_against_brute(spark):
    vals = {"a": [48.0, 52.5, 51.0, 49.5, 55.0], "b": [50.0], "c": [7.0, 7.0, 7.0]}
    rows = [(k, v) for k, vs in vals.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in stats.mean_interval(df, "v", 0.95, "g").collect()}
    xs = vals["a"]
    half = dist.t_quantile(0.975, 4) * statistics.stdev(xs) / math.sqrt(5)
    assert got["a"].lower == pytest.approx(statistics.mean(xs) - half)
    assert got["b"].lower is None and got["b"].n == 1
    one = {r.g: r for r in stats.ttest_one_sample(df, "v", 50.0, "g").collect()}
    t = (statistics.mean(xs) - 50) / (statistics.stdev(xs) / math.sqrt(5))
    assert one["a"].t == pytest.approx(t)
    assert one["a"].p == pytest.approx(dist.t_two_sided_p(t, 4))
    assert one["c"].t is None and one["c"].p is None


def test_two_sample_pooled(spark):
    a, b = [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0]
    df = spark.createDataFrame([(0, "x", v) for v in a] + [(0, "y", v) for v in b]
                               + [(1, "x", 5.0)], "s int, arm string, v double")
    got = {r.s: r for r in stats.ttest_two_sample(df, "v", F.col("arm"), "x", "y", "s")
           .collect()}
    sp2 = (3 * statistics.variance(a) + 2 * statistics.variance(b)) / 5
    t = (statistics.mean(a) - statistics.mean(b)) / math.sqrt(sp2 * (1 / 4 + 1 / 3))
    assert got[0].t == pytest.approx(t) and got[0].df == 5
    assert got[0].reject == (dist.t_two_sided_p(t, 5) < 0.05)
    assert got[1].t is None and got[1].p is None


def test_normal_scores_against_python(spark, root):
    out = st.score_measures(spark, root).limit(200).collect()
    assert out
    # refit one seller by hand
    seller = out[0].seller_id
    mine = [r for r in st.score_measures(spark, root).where(F.col("seller_id") == seller)
            .collect()]
    totals = [r.order_total for r in mine if r.order_total is not None]
    law = statistics.NormalDist(statistics.fmean(totals), statistics.pstdev(totals))
    for r in mine[:20]:
        assert r.lower == pytest.approx(law.cdf(r.order_total), abs=1e-12)
        assert r.upper == pytest.approx(1 - r.lower)


def test_quantiles_approx_rank_error(spark, root):
    from quarry.plans import sales
    from quarry.sources.tables import Tables
    t = Tables(spark, root)
    lines = sales.sales_lines(t.order_lines, t.order_headers)
    values = {}
    for r in lines.select("seller_id", F.col("total_sales").cast("double").alias("v")) \
            .where("v IS NOT NULL").collect():
        values.setdefault(r.seller_id, []).append(r.v)
    for r in st.quantiles_approx(spark, root).collect():
        xs = sorted(values[r.seller_id])
        n = len(xs)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < got)
            hi = sum(1 for x in xs if x <= got)
            want = p * (n - 1)
            assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n, (r.seller_id, p)


def test_constant_and_empty_groups(spark):
    df = spark.createDataFrame([("k", 3.0), ("k", 3.0), ("m", 1.0), ("m", 2.0)],
                               "g string, v double")
    sm = {r.g: r for r in stats.shape_moments(df, "v", "g").collect()}
    assert sm["k"].skewness is None and sm["m"].skewness == pytest.approx(0.0)
    h = stats.histogram(df.where("g = 'k'"), "v", 20).collect()
    assert len(h) == 1 and h[0]["count"] == 2
    ct = {r.g: r for r in stats.central_tendency(
        spark.createDataFrame([("a", 2.0), ("a", 1.0), ("a", 2.0), ("a", 1.0), ("a", 9.0)],
                              "g string, v double"), "v", "g").collect()}
    assert ct["a"].mode == 1.0 and ct["a"].median == 2.0
    assert sorted(rows_of(stats.frequency_table(
        spark.createDataFrame([(1,), (3,), (3,)], "n int"), "n", "n", "c"))) == \
        [(1, 1), (2, 0), (3, 2)]


def test_poisson_scores_of_any_size(spark):
    rows = [(0, 2.0), (3, 2.0), (50, 2.0), (900, 1000.0), (1000, 1000.0), (2_000_000_000, 3.0), (1_000_000, 1_000_000.0), (4, 0.0)]
    got = stats.poisson_scores(spark.createDataFrame(rows, "k long, lam double"), "k", F.col("lam")).collect()
    for (k, lam), r in zip(rows, got):
        if k <= 1000 and lam:
            points = [math.exp(i * math.log(lam) - lam - math.lgamma(i + 1)) for i in range(3000)]
            assert r.pmf == pytest.approx(points[k], rel=1e-9) and r.upper == pytest.approx(math.fsum(points[k:]), abs=1e-11)
    assert (got[5].pmf, got[5].upper) == (0, 0) and got[6].upper == pytest.approx(0.5, abs=1e-3)
    assert (got[7].pmf, got[7].upper) == (0, 0)
