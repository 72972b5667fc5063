import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import columns as c
from quarry.functions.text import contains_any, evaluated_once
from quarry.operators import relational as rel


def test_string_helpers(spark):
    df = spark.createDataFrame([("anna", "Lee", "12 Main St"), ("Bob", None, "Solo"),
                                (None, "X", "")], "a string, b string, addr string")
    out = df.select(c.concat_labels(F.col("a"), F.col("b")).alias("full"),
                    c.serialize_row(F.col("a"), F.col("b")).alias("ser"),
                    c.capitalize_first(F.col("a")).alias("cap"),
                    c.nth_token(F.col("addr"), 2).alias("second"),
                    c.is_palindrome(F.col("a")).alias("pal"),
                    c.padded_id(F.lit(42), 5).alias("pad")).collect()
    assert [r.full for r in out] == ["anna Lee", None, None]
    assert [r.ser for r in out] == ["anna,Lee", "Bob,NULL", "NULL,X"]
    assert out[0].cap == "Anna" and out[0].second == "Main" and out[1].second == "Solo"
    assert out[0].pal is True and out[1].pal is True and out[0].pad == "00042"
    assert df.where(c.is_palindrome(F.col("a"), ignore_case=False)).count() == 1
    like = df.where(c.matches_like(F.col("a"), "A%")).count()
    assert like == 1


def test_date_helpers(spark):
    df = spark.createDataFrame([("31-01-2020",), ("bad",), (None,)], "s string")
    got = df.select(c.parse_day_first(F.col("s")).alias("d")).collect()
    assert got[0].d == dt.date(2020, 1, 31) and got[1].d is None and got[2].d is None
    r = spark.createDataFrame([(dt.date(2015, 1, 30),), (None,)], "d date").select(
        c.render_date(F.col("d"), "MM/dd/yy", "n/a").alias("r")).collect()
    assert [x.r for x in r] == ["01/30/15", "n/a"]


def test_number_helpers(spark):
    df = spark.createDataFrame([(4, 0, None), (-3, 2, 5)], "x int, y int, z int")
    out = df.select(c.ratio(F.col("x"), F.col("y")).alias("r"),
                    c.row_sum(F.col("x"), F.col("y"), F.col("z")).alias("s"),
                    *[v.alias(k) for k, v in c.sign_and_parity(F.col("x")).items()]).collect()
    assert out[0].r is None and out[1].r == -1.5
    assert [o.s for o in out] == [4, 4] and out[0].is_even and not out[1].is_even


def test_array_and_map_helpers(spark):
    df = spark.createDataFrame([([3, 1, 3, 2],), ([],), ([7],)], "a array<int>")
    out = df.select(*[v.alias(k) for k, v in c.array_summary(F.col("a")).items()],
                    c.contains_run(F.col("a"), [1, 3]).alias("run"),
                    c.chunk(F.col("a"), 3).alias("rows")).collect()
    assert out[0].second_smallest == 2 and out[2].second_smallest is None
    assert out[1].is_empty and out[0].sum == 9 and out[0].run and not out[2].run
    assert out[0].rows == [[3, 1, 3], [2]] and out[1].rows == []
    m = spark.createDataFrame([({"a": 1, "b": 5}, {"b": 9, "c": 2})],
                              "l map<string,int>, r map<string,int>")
    r = m.select(c.merge_maps(F.col("l"), F.col("r")).alias("m")).select(
        "m", c.has_all_keys(F.col("m"), ["a", "c"]).alias("all"),
        c.top_values(F.col("m"), 2).alias("top")).first()
    assert r.m == {"a": 1, "b": 9, "c": 2} and r.all and r.top == [9, 2]


def test_relational_helpers(spark):
    # made-up employees for the test, with a NULL manager key
    emp = spark.createDataFrame(
        [(1, None, 10, dt.date(2010, 1, 1), 100.0), (2, 1, 10, dt.date(2009, 5, 1), 80.0),
         (3, 1, 20, dt.date(2012, 1, 1), 80.0), (4, 2, 20, dt.date(2013, 1, 1), 50.0)],
        "id int, mgr int, dept int, hired date, pay double")
    mgr = emp.select(F.col("id").alias("mgr"), F.col("hired").alias("mgr_hired"))
    before = rel.join_theta(emp, mgr, ["mgr"], emp["hired"] < mgr["mgr_hired"])
    assert [r.id for r in before.collect()] == [2]
    ids = spark.createDataFrame([(1,), (None,)], "mgr int")
    assert rel.anti_join(emp, ids, "mgr", null_aware=True).count() == 0
    assert rel.anti_join(emp, ids, "mgr").count() == 2
    assert sorted(r.id for r in rel.filter_vs_aggregate(emp, "pay", "avg", ">").collect()) == \
        [1, 2, 3]
    best = sorted(r.id for r in rel.best_per_group(emp, ["dept"], "pay").collect())
    assert best == [1, 3]
    top = rel.dense_top_n(emp, ["dept"], "pay", 1).collect()
    assert sorted(r.id for r in top) == [1, 3]
    prev = rel.with_previous(emp, "id", "pay").orderBy("id").collect()
    assert prev[0].prev_pay is None and prev[1].pay_change == -20.0
    u = rel.union_distinct(emp.select("dept"), emp.select("dept"))
    assert sorted(r.dept for r in u.collect()) == [10, 20]
    bf = rel.backfill(emp, {"pay": "salary"}, {"yearly": F.col("salary") * 12})
    assert "salary" in bf.columns and bf.first().yearly == 1200.0
    shares = {r.dept: r.pct for r in rel.share_of_total(emp, ["dept"], "pay", 310.0).collect()}
    assert abs(shares[10] - 180 / 3.1) < 1e-9


def test_value_named_several_times_is_computed_once(spark):
    twice = evaluated_once(F.rand(), lambda x: F.when(x > 0.5, x - x).otherwise(F.sqrt(x) * F.sqrt(x) - x))
    found = spark.range(200).select(twice.alias("d")).agg(F.max(F.abs("d")).alias("d")).first()
    assert found.d < 1e-12
    words = spark.createDataFrame([("SQL and Go",), ("",), (None,)], "t string")
    assert [r[0] for r in words.select(contains_any(F.lower("t"), ["go", "sql", "rust"])).collect()] == [["go", "sql"], [], []]
