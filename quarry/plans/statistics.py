"""Statistics jobs over the library's tables.

Each job reads its inputs, shapes the value column and calls the matching
operator in :mod:`quarry.operators.stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import norm_key
from quarry.operators import stats
from quarry.plans import sales
from quarry.sources.tables import Tables


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return stats.profile_table(Tables(spark, root).order_lines)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_numeric(Tables(spark, root).order_lines,
                                  ["quantity", "price_per_unit"])


def central_tendency(spark: SparkSession, root: str) -> DataFrame:
    return stats.central_tendency(Tables(spark, root).events, "value", "event_type")


def dispersion(spark: SparkSession, root: str) -> DataFrame:
    return stats.dispersion(Tables(spark, root).events.where(F.col("value").isNotNull()),
                            "value", "event_type")


def _lines_with_category(t: Tables) -> DataFrame:
    return t.order_lines.join(t.product_catalog.select("product_id", "category_id"),
                              "product_id")


def quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.quantiles(_lines_with_category(t), "price_per_unit",
                           (0.1, 0.25, 0.5, 0.75, 0.9), "category_id")


def quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = sales.sales_lines(t.order_lines, t.order_headers)
    return stats.quantiles_approx(lines, "total_sales", (0.5, 0.9, 0.99), "seller_id")


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shipping delay in days per carrier (names trimmed and lower-cased)."""
    t = Tables(spark, root)
    delays = (t.shipments.select("order_id", "shipping_date",
                                 norm_key(F.col("shipping_providers")).alias("provider"))
              .join(t.order_headers.select("order_id", "order_date"), "order_id")
              .select("provider", F.datediff("shipping_date", "order_date").alias("delay")))
    return stats.box_summary(delays, "delay", "provider")


def shape_moments(spark: SparkSession, root: str) -> DataFrame:
    return stats.shape_moments(Tables(spark, root).events, "value", "event_type")


def frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Orders per total item count, zero-filled between the extremes."""
    per_order = (Tables(spark, root).order_lines.groupBy("order_id")
                 .agg(F.sum("quantity").alias("n_items")))
    return stats.frequency_table(per_order, "n_items", "n_items", "orders")


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(Tables(spark, root).order_lines, "price_per_unit", 20)


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    return stats.density_curve(Tables(spark, root).events, "value", "event_type", 101)


def covariance_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.covariance_correlation(_lines_with_category(t), "quantity",
                                        "price_per_unit", "category_id")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(Tables(spark, root).lineitem,
                                    ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])


def mean_interval(spark: SparkSession, root: str) -> DataFrame:
    return stats.mean_interval(Tables(spark, root).events, "value", 0.95, "event_type")


def payment_retries(payments: DataFrame) -> DataFrame:
    """Per paid order: ``retried`` (any failed attempt) and the month of its
    earliest dated payment."""
    return payments.groupBy("order_id").agg(
        F.max(F.when(F.col("payment_status") == "failed", 1).otherwise(0)).alias("retried"),
        F.trunc(F.min("payment_date"), "month").alias("month"))


def proportion_interval(spark: SparkSession, root: str) -> DataFrame:
    per_order = payment_retries(Tables(spark, root).payments)
    return stats.proportion_interval(per_order, "retried", by="month")


def ttest_two_sample(spark: SparkSession, root: str) -> DataFrame:
    ev = Tables(spark, root).events
    seg = (ev.where(F.col("event_type").isin("purchase", "view") & F.col("value").isNotNull())
           .withColumn("segment", (F.col("user_id") % 10).cast("bigint")))
    return stats.ttest_two_sample(seg, "value", F.col("event_type"), "purchase", "view",
                                  "segment")


def ttest_one_sample(spark: SparkSession, root: str) -> DataFrame:
    return stats.ttest_one_sample(Tables(spark, root).events, "value", 50.0, "event_type")


def score_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order counts per shopper scored against one Poisson law whose
    rate is the mean monthly count."""
    h = Tables(spark, root).order_headers
    counts = (h.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders")))
    lam = counts.agg(F.avg("orders")).first()[0]  # one number
    scored = counts.withColumn("lambda", F.lit(lam).cast("double"))
    return stats.poisson_scores(scored, "orders", F.col("lambda")).select(
        "customer_id", "month", "orders", "lambda", "pmf", "upper")


def score_measures(spark: SparkSession, root: str) -> DataFrame:
    """Order totals scored against a normal law fitted per seller."""
    t = Tables(spark, root)
    lines = sales.sales_lines(t.order_lines, t.order_headers)
    totals = (lines.groupBy("order_id", "seller_id")
              .agg(F.sum("total_sales").cast("double").alias("order_total"))
              .where(F.col("seller_id").isNotNull()))
    return stats.normal_scores(totals, "order_total", "seller_id").select(
        "order_id", "seller_id", "order_total", "lower", "upper")
