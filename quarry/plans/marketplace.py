"""Marketplace loading, auditing and shopper-level table jobs.

``ingest`` reads the raw tables with declared schemas, quarantines bad rows
with a reason and writes clean tables; ``build_line_table`` writes the shared
line table once so that a batch of reports reads it instead of re-joining;
``report_suite`` runs all fourteen sales reports against that table.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import band, join_peers, key_audit, sample_rows
from quarry.plans import sales
from quarry.session import checkpoint_root, work_path
from quarry.sources import files
from quarry.sources.tables import (MARKETPLACE, MARKETPLACE_FOREIGN_KEYS, SCHEMAS,
                                   Tables, load)
from quarry.functions.text import norm_key

PRIMARY_KEYS = {name: SCHEMAS[name].fieldNames()[0] for name in MARKETPLACE}


# ------------------------------------------------------------------ audit / ingest

def marketplace_key_audit(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: load(spark, root, n) for n in MARKETPLACE}
    return key_audit(tables, PRIMARY_KEYS, MARKETPLACE_FOREIGN_KEYS)


def classify_rows(df: DataFrame, key: str,
                  parents: list[tuple[str, DataFrame]]) -> DataFrame:
    """Every input row once, with ``_reason`` NULL for a clean row.

    Rows are first reduced to distinct contents with a multiplicity ``_n``
    (partial aggregation handles repeated rows); a key with more than one
    content is a conflict.  Extra copies of an exact repeat are expanded back
    with ``sequence`` so counts stay exact.  Reasons, first applicable wins:
    ``null_key``, ``conflicting_key``, ``duplicate_row``, ``orphan_<column>``.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    variants = (distinct.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_variants")))
    rows = distinct.join(variants, key, "left")
    orphan = F.lit(None).cast("string")
    for col, parent_keys in parents:
        flag = f"_has_{col}"
        rows = rows.join(parent_keys.select(F.col(parent_keys.columns[0]).alias(col))
                         .distinct().withColumn(flag, F.lit(True)), col, "left")
        orphan = F.when(orphan.isNull() & F.col(col).isNotNull() & F.col(flag).isNull(),
                        F.lit(f"orphan_{col}")).otherwise(orphan)
    base = (F.when(F.col(key).isNull(), "null_key")
            .when(F.col("_variants") > 1, "conflicting_key"))
    whole = rows.withColumn("_base", base).withColumn("_orphan", orphan)
    # the first copy of a clean-keyed row keeps the key checks' verdict; extra copies are repeats
    first = whole.select(*cols, F.coalesce("_base", "_orphan").alias("_reason"))
    extra = (whole.where(F.col("_base").isNull() & (F.col("_n") > 1))
             .select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
             .select(*cols, F.lit("duplicate_row").alias("_reason")))
    first_all = whole.where(F.col("_base").isNotNull() & (F.col("_n") > 1)).select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"),
        F.col("_base").alias("_reason")).drop("_copy")
    return first.unionByName(extra).unionByName(first_all)


def ingest(spark: SparkSession, source_root: str, out_root: str) -> DataFrame:
    """Load, audit and quarantine the marketplace tables.

    Writes ``<out_root>/clean/<table>`` for each table and one quarantine
    table ``<out_root>/quarantine`` (table_name, reason, row as JSON).  A
    rerun overwrites both.  Returns one summary row per table.
    """
    raw = {n: load(spark, source_root, n) for n in MARKETPLACE}
    summaries = []
    for name in MARKETPLACE:
        parents = [(col, raw[parent].select(pkey))
                   for (child, col, parent, pkey) in MARKETPLACE_FOREIGN_KEYS if child == name]
        classified = classify_rows(raw[name], PRIMARY_KEYS[name], parents)
        staged = work_path(spark, f"ingest-{name}")
        files.table_sink(classified, staged)
        staged_df = spark.read.parquet(staged)
        clean_path = f"{out_root}/clean/{name}"
        files.table_sink(staged_df.where(F.col("_reason").isNull()).drop("_reason"), clean_path)
        bad = staged_df.where(F.col("_reason").isNotNull())
        files.table_sink(bad.select(F.lit(name).alias("table_name"),
                                    F.col("_reason").alias("reason"),
                                    F.to_json(F.struct(*raw[name].columns)).alias("row")),
                         f"{out_root}/quarantine/table_name={name}")
        summaries.append((name, staged_df, clean_path))
    out = None
    for name, staged_df, _ in summaries:
        row = staged_df.agg(F.count(F.lit(1)).alias("rows_read"),
                            F.count_if(F.col("_reason").isNull()).alias("rows_kept")).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("rows_quarantined"))
        out = row if out is None else out.unionByName(row)
    return out


def sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """:func:`ingest` into a folder that belongs to the source, so a rerun replaces its output."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return ingest(spark, root, f"{checkpoint_root(spark)}/sales-ingest-{name}")


def build_line_table(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the shared line table once and return it read back."""
    t = Tables(spark, root)
    lines = sales.sales_lines(t.order_lines, t.order_headers)
    files.table_sink(lines, out_path)
    return spark.read.parquet(out_path)


def sales_lines_build(spark: SparkSession, root: str) -> DataFrame:
    return build_line_table(spark, root, work_path(spark, "sales-lines"))


def report_suite(spark: SparkSession, root: str, out_root: str,
                 as_of: dt.date = sales.AS_OF) -> DataFrame:
    """Run all fourteen sales reports for one ``as_of`` and write each as a table.

    The line table is written first, so the expensive distinct-and-join runs
    once for the whole suite.  Returns (report, rows, path) per report.
    """
    t = Tables(spark, root)
    lines = build_line_table(spark, root, f"{out_root}/_lines")
    reports = {
        "top_products": sales.top_products(lines, t.product_catalog),
        "category_contribution": sales.category_contribution(
            lines, t.product_catalog, t.shop_categories),
        "never_ordered": sales.never_ordered(t.shoppers, t.order_headers),
        "monthly_trend": sales.monthly_trend(lines, as_of),
        "best_category_by_state": sales.best_category_by_state(
            lines, t.shoppers, t.product_catalog, t.shop_categories),
        "lifetime_spend": sales.lifetime_spend(lines, t.shoppers),
        "shipping_delays": sales.shipping_delays(t.shipments, t.order_headers, t.shoppers),
        "payment_rates": sales.payment_rates(t.payments, t.order_headers),
        "top_sellers": sales.top_sellers(lines, t.sellers),
        "profit_margin": sales.profit_margin(lines, t.product_catalog),
        "inactive_sellers": sales.inactive_sellers(lines, t.order_headers, t.sellers, as_of),
        "top_customers_by_state": sales.top_customers_by_state(lines, t.shoppers),
        "returning_rate": sales.returning_rate(t.order_headers, t.shoppers),
        "churn_rate": sales.churn_rate(t.order_headers, t.shoppers, as_of),
    }
    rows = []
    for name, df in reports.items():
        path = f"{out_root}/{name}"
        files.table_sink(df, path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows bigint, path string")


def sales_report_suite(spark: SparkSession, root: str) -> DataFrame:
    return report_suite(spark, root, work_path(spark, "sales-reports"))


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the top-products report as a headed CSV folder and read it back."""
    report = sales.sales_top_products(spark, root)
    path = files.csv_sink(report.coalesce(1), work_path(spark, "top-products-csv"))
    return files.csv_load_typed(spark, path, report.schema)


# ------------------------------------------------------------------ order and shopper tables

def calendar_facts(df: DataFrame, date_col: str) -> DataFrame:
    """Calendar facts of a date column: parts, quarter, fiscal year, last Saturday."""
    d = F.col(date_col)
    quarter_start = F.trunc(d, "quarter")
    fiscal_year = F.year(d) - F.when(F.month(d) < 4, 1).otherwise(0)
    return df.select(
        "*", F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofweek(d).alias("weekday"), quarter_start.alias("quarter_start"),
        F.datediff(quarter_start, F.add_months(quarter_start, -3)).alias("prev_quarter_days"),
        F.make_date(fiscal_year, F.lit(4), F.lit(1)).alias("fiscal_year_start"),
        F.next_day(F.date_sub(F.last_day(d), 7), "SAT").alias("last_saturday"))


def order_calendar(spark: SparkSession, root: str) -> DataFrame:
    headers = Tables(spark, root).order_headers
    return calendar_facts(headers.select("order_id", "order_date")
                          .where(F.col("order_date").isNotNull()), "order_date")


def shopper_labels(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).shoppers
    first, last = F.trim("first_name"), F.trim("last_name")
    return s.select(
        "customer_id",
        F.concat(first, F.lit(" "), last).alias("full_name"),
        F.upper(F.substr(first, F.lit(1), F.lit(1))).alias("initial"),
        F.concat(F.lower(F.substr(F.col("first_name"), F.lit(1), F.lit(1))),
                 F.lower(last)).alias("handle"),
        F.lpad(F.col("customer_id").cast("string"), 15, "0").alias("padded_id"))


def shopper_namesakes(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).shoppers
    pairs = join_peers(s, ["first_name", "last_name", "state"], "customer_id")
    return pairs.select("customer_id", F.col("other_customer_id"),
                        "first_name", "last_name", "state")


def tenure(df: DataFrame, start: str, as_of: dt.date) -> DataFrame:
    """Whole months (MySQL rule: a month counts once its day is reached),
    years, remaining months and total days from ``start`` to ``as_of``."""
    d, end = F.col(start), F.lit(as_of)
    months = ((F.year(end) - F.year(d)) * 12 + (F.month(end) - F.month(d))
              - F.when(F.dayofmonth(end) < F.dayofmonth(d), 1).otherwise(0))
    return df.select("*",
                     F.floor(months / 12).cast("int").alias("years"),
                     F.pmod(months, F.lit(12)).cast("int").alias("months_rem"),
                     F.datediff(end, d).alias("total_days"))


def shopper_tenure(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).shoppers.select("customer_id", "registered_on")
    return tenure(s, "registered_on", sales.AS_OF).drop("registered_on")


def state_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and distinct buyers per normalized state.  Orders are counted per
    customer first, so the shopper join sees one row per buyer."""
    t = Tables(spark, root)
    per_customer = (t.order_headers.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_customer.join(t.shoppers.select("customer_id", "state"), "customer_id")
            .groupBy(norm_key(F.col("state")).alias("state"))
            .agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("buyers")))


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).shoppers.dropna(subset=["state", "registered_on"])


def sample_order_lines(spark: SparkSession, root: str, n: int = 1000,
                       seed: int = 42) -> DataFrame:
    return sample_rows(Tables(spark, root).order_lines, n, seed)


# ------------------------------------------------------------------ warehouse customers

def region_nation_customer_chain(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (t.region.join(t.nation, F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .join(t.customer.select("c_custkey", "c_name", "c_nationkey"),
                  F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .select("r_regionkey", "r_name", "n_nationkey", "n_name", "c_custkey", "c_name"))


def manager_report(spark: SparkSession, root: str) -> DataFrame:
    c = Tables(spark, root).customer.select("c_custkey", "c_name", "c_acctbal")
    managers = c.select(F.col("c_custkey").alias("manager_key"),
                        F.col("c_name").alias("manager_name"),
                        F.col("c_acctbal").alias("manager_acctbal"))
    parent = F.when(F.col("c_custkey") >= 10, F.floor(F.col("c_custkey") / 10))
    return (c.withColumn("_parent", parent.cast("bigint"))
            .join(managers, F.col("_parent") == F.col("manager_key"), "left")
            .select("c_custkey", "c_name", "manager_key", "manager_name", "manager_acctbal"))


def balance_bands(spark: SparkSession, root: str) -> DataFrame:
    c = Tables(spark, root).customer
    bal = F.col("c_acctbal")
    bonus = F.when(bal >= 5000, bal * 0.10).when(bal >= 1000, bal * 0.05).otherwise(0.0)
    return c.select("c_custkey", band(bal, [(5000, "A"), (1000, "B")], "C").alias("band"),
                    F.greatest(bonus, F.lit(0.0)).alias("bonus"))
