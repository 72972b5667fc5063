"""Staff reports against SQL, and their operators against direct counts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.hierarchy import totals_below, valid_parents
from quarry.operators.order import count_above_later, exact_quantiles
from quarry.plans import staff, staff_sql as q
from conftest import assert_same_rows

CASES = [
    (staff.staff_report, q.STAFF_REPORT_SQL),
    (staff.department_pay, q.DEPARTMENT_PAY_SQL),
    (staff.manager_teams, q.MANAGER_TEAMS_SQL),
    (staff.same_job_as, q.SAME_JOB_SQL),
    (staff.pay_compression, q.PAY_COMPRESSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, odd_root, job, sql, folder):
    where = root if folder == "sf0.01" else odd_root
    assert_same_rows(job(spark, where), sql, where)


def below(parents, key):
    """Everyone from whom following parents leads to ``key``."""
    found = set()
    for start in parents:
        seen, at = set(), parents[start]
        while at is not None and at not in seen:
            if at == key:
                found.add(start)
            seen.add(at)
            at = parents.get(at)
    return found - {key}


@pytest.mark.parametrize("shape", ["random", "chain", "loops", "star", "none"])
def test_totals_below_in_any_hierarchy(spark, shape):
    rng, n = random.Random(7), 60
    parents = {
        "random": {i: rng.choice([None, *range(n)]) for i in range(n)},
        "chain": {i: i - 1 if i else None for i in range(n)},
        "loops": {i: {0: 6, 7: 8, 8: 7, 9: 10, 10: 11, 11: 9}.get(i, i - 1 if i < 7 else i % 12) for i in range(n)},
        "star": {i: 0 for i in range(n)},
        "none": dict.fromkeys(range(n)),
    }[shape]
    parents = {k: None if v == k else v for k, v in parents.items()}
    rows = spark.createDataFrame([(k, v, 1, k * k) for k, v in parents.items()], "id int, up int, one long, square long")
    got = {r.id: (r.one, r.square) for r in totals_below(rows, "id", "up", ["one", "square"]).collect()}
    assert got == {k: (len(b), sum(x * x for x in b)) for k in parents for b in [below(parents, k)]}


def test_valid_parents(spark):
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 9), (4, None)], "id int, up int")
    assert {r.id: r.up for r in valid_parents(rows, "id", "up").collect()} == {1: None, 2: 1, 3: None, 4: None}


def test_lookup_of_one_row(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("c", None), ("d", 2)], "name string, job int")
    def same(name):
        return sorted(r.name for r in rel.rows_like_one(rows, F.col("name") == name, "job", name).collect())
    assert same("a") == ["a", "b", "b"] and same("c") == same("x") == []
    with pytest.raises(ValueError, match="more than one b"):
        same("b")


def test_pairs_of_points_and_ranges(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(40)]), rng.choice([None, *range(40)]), rng.choice("ab")) for i in range(150)]
    df = spark.createDataFrame(rows, "id int, low int, high int, side string")
    got = rel.join_ranges(df, df, "low", "low", "high", keys=["side"], bits=6)  # with itself
    assert got.columns == [*df.columns, *[f"other_{c}" for c in df.columns]]
    expected = sorted((a[0], b[0]) for a in rows for b in rows if a[1] is not None and a[3] == b[3]
                      and (b[1] is None or b[1] <= a[1]) and (b[2] is None or a[1] <= b[2]))
    assert sorted((r.id, r.other_id) for r in got.collect()) == expected
    above = rel.join_ranges(df, df.select("id", (F.col("low") + 1).alias("from"), F.lit(None).alias("to"))
                            .where("from IS NOT NULL"), "low", "from", "to", bits=31)  # low > other low
    assert above.count() == sum(a[1] > b[1] for a in rows for b in rows if None not in (a[1], b[1]))


def test_comparison_with_another_row_of_the_table(spark):
    # made-up employees for the test
    staff_rows = spark.createDataFrame([(1, None, 2010), (2, 1, 2009), (3, 1, 2012)], "id int, boss int, year int")
    boss = staff_rows.withColumn("boss", F.col("id"))
    got = rel.join_theta(staff_rows, boss, ["boss"], F.col("l.year") < F.col("r.year")).select("l.id", "r.year")
    assert [tuple(r) for r in got.collect()] == [(2, 2010)]


def test_maps_merge_across_rows(spark):
    rows = [("a", 1, {"x": 1, "y": 2}), ("a", 2, {"y": None, "z": 4}), ("a", 0, {"x": 9}), ("b", 1, None), (None, 5, {"x": 3})]
    df = spark.createDataFrame(rows, "g string, at int, m map<string,int>")
    got = {r.g: r.merged for r in rel.merge_map_rows(df, ["g"], "m", ["at"]).collect()}
    assert got == {"a": {"x": 1, "y": None, "z": 4}, "b": {}, None: {"x": 3}}


def test_counts_of_later_and_higher_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("ab"), rng.randrange(30), rng.randrange(9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, x int, y int")
    expected = {a[0]: n for a in rows for n in [sum(a[1] == b[1] and b[2] > a[2] and b[3] > a[3] for b in rows)] if n}
    assert {r.id: r.n for r in count_above_later(df, "g", "id", "x", "y", bits=5).collect()} == expected


def test_exact_quantiles_interpolate(spark):
    rng = random.Random(6)
    rows = [(g, rng.choice([None, round(rng.random() * 20, rng.choice([0, 3]))])) for g in ["a", "b", None] for _ in range(200)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    shares = [0.0, 0.1, 0.5, 0.73, 1.0]
    whole = df.groupBy("g").agg(F.percentile("v", shares).alias("p")).where("p IS NOT NULL").collect()
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", shares).collect()}
    assert {r.g: [pytest.approx(x) for x in r.p] for r in whole} == got
    alone = exact_quantiles(df, [], "v", [0.5]).first().quantiles
    assert alone == [pytest.approx(df.agg(F.percentile("v", 0.5)).first()[0])]


def test_service_starts_on_the_day(spark, tmp_path):
    # made-up employees for the test: hired a year before, on the day after, and in the future
    days = [dt.date(2025, 1, 1), dt.date(2024, 1, 2), dt.date(2026, 1, 2), None]
    columns = "employee_id long, first_name string, last_name string, email string, phone string, hire_date date, job_id long, " \
              "job_title string, salary decimal(12,2), commission_pct decimal(4,2), manager_id long, department_id long"
    spark.createDataFrame([(i, "A", "B", None, None, d, 1, "x", None, None, 0, 1) for i, d in enumerate(days)],
                          columns).write.parquet(f"{tmp_path}/employees.parquet")
    spark.createDataFrame([(1, "d", 1, "s", "c")], "department_id long, department_name string, location_id long, "
                          "street_address string, city string").write.parquet(f"{tmp_path}/departments.parquet")
    got = {r.employee_id: (r.years, r.months_rem, r.grade, r.commission) for r in staff.staff_report(spark, str(tmp_path)).collect()}
    assert got == {0: (1, 0, None, 0.0), 1: (1, 11, None, 0.0), 2: (None, None, None, 0.0), 3: (None, None, None, 0.0)}
