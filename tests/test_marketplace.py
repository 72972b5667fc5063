import datetime as dt

import pytest

from quarry.plans import marketplace as m
from quarry.plans import marketplace_sql as q
from conftest import assert_same_rows, rows_of

CASES = [
    (m.marketplace_key_audit, q.KEY_AUDIT_SQL),
    (m.order_calendar, q.ORDER_CALENDAR_SQL),
    (m.shopper_labels, q.SHOPPER_LABELS_SQL),
    (m.shopper_namesakes, q.SHOPPER_NAMESAKES_SQL),
    (m.shopper_tenure, q.SHOPPER_TENURE_SQL),
    (m.state_order_counts, q.STATE_ORDER_COUNTS_SQL),
    (m.drop_missing, q.DROP_MISSING_SQL),
    (m.region_nation_customer_chain, q.REGION_NATION_CUSTOMER_CHAIN_SQL),
    (m.manager_report, q.MANAGER_REPORT_SQL),
    (m.balance_bands, q.BALANCE_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_ingest_summary(spark, root):
    out = {r.table_name: r for r in m.sales_ingest(spark, root).collect()}
    assert set(out) == set(m.MARKETPLACE)
    for r in out.values():
        assert r.rows_read == r.rows_kept + r.rows_quarantined
    assert_same_rows(m.sales_ingest(spark, root).where("table_name = 'order_lines'"),
                     q.SALES_INGEST_SQL, root)


def test_classify_rows_reasons(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "x"), (4, "z")],
        "id int, v string")
    parent = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("z",)], "v string")
    order = lambda x: (x[0] is None, x[0] or 0, x[1], x[2] or "")
    got = sorted(((r.id, r.v, r._reason) for r in
                  m.classify_rows(df, "id", [("v", parent)]).collect()), key=order)
    assert got == sorted([(1, "a", None), (1, "a", "duplicate_row"), (1, "a", "duplicate_row"),
                          (2, "b", "conflicting_key"), (2, "c", "conflicting_key"),
                          (None, "d", "null_key"), (3, "x", "orphan_v"), (4, "z", None)],
                         key=order)


def test_calendar_decisions(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 10),), (dt.date(2024, 2, 29),)], "d date")
    rows = m.calendar_facts(df, "d").orderBy("d").collect()
    assert rows[0].last_saturday == dt.date(2015, 1, 31)
    assert rows[0].fiscal_year_start == dt.date(2014, 4, 1)
    assert rows[0].prev_quarter_days == 92
    assert rows[1].prev_quarter_days == 92 and rows[1].quarter_start == dt.date(2024, 1, 1)


def test_tenure_month_rule(spark):
    df = spark.createDataFrame([(dt.date(2003, 12, 4),), (dt.date(2020, 1, 31),)], "d date")
    rows = m.tenure(df, "d", dt.date(2017, 8, 3)).orderBy("d").collect()
    assert rows[0].years * 12 + rows[0].months_rem == 163


def test_sample_exact_and_reproducible(spark, root):
    a = rows_of(m.sample_order_lines(spark, root))
    b = rows_of(m.sample_order_lines(spark, root))
    assert len(a) == 1000 and sorted(a, key=str) == sorted(b, key=str)
    other = rows_of(m.sample_order_lines(spark, root, seed=7))
    assert sorted(a, key=str) != sorted(other, key=str)


def test_csv_round_trip(spark, root):
    from quarry.plans import sales
    back = m.report_csv_export(spark, root)
    assert sorted(rows_of(back)) == sorted(rows_of(sales.sales_top_products(spark, root)))


def test_report_suite_writes_all(spark, small_root):
    out = m.sales_report_suite(spark, small_root).collect()
    assert len(out) == 14
