"""Order reports that look across lines, payments and shipments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import norm_key
from quarry.plans.sales import REVENUE, sales_lines
from quarry.session import spread_by, staged
from quarry.sources.tables import Tables

TREND_AS_OF = dt.date(2026, 4, 1)
RETENTION_AS_OF = dt.date(2026, 1, 1)
LATE_DAYS = 7


def bought_together(order_lines: DataFrame, k: int = 3) -> DataFrame:
    """For each product, the ``k`` others found most often in the same orders.

    An order becomes one sorted set of products, and each pair of the set is
    counted once, smaller id first.  Pairs are dealt over tasks by both ids, so
    a best seller is spread over its companions and a task's counts stay small
    however many different pairs there are; only the best ``k`` of each task
    reach the final ranking.
    """
    lines = spread_by(order_lines.select("order_id", "product_id").dropna(), "order_id")
    baskets = staged(lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("held")), "baskets")
    orders = baskets.select(F.explode("held").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_orders"))
    rest = F.expr("slice(held, place + 2, size(held))")
    pairs = baskets.select("held", F.posexplode("held").alias("place", "a")).select("a", F.explode(rest).alias("b"))
    pairs = spread_by(pairs, ["a", "b"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.inline(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                            F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    return (pairs.select("orders_together", both).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).join(orders, "product_id")
            .select("product_id", "rank", "companion_id", "orders_together",
                    (F.col("orders_together") / F.col("_orders")).alias("share")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(Tables(spark, root).order_lines)


def orders_shipped_unpaid(spark: SparkSession, root: str) -> DataFrame:
    """Orders that were sent although no payment for them succeeded, with the amount at stake."""
    t = Tables(spark, root)
    sent = t.shipments.where(F.col("shipping_date").isNotNull()).groupBy("order_id").agg(
        F.min("shipping_date").alias("first_shipped"))
    status = norm_key(F.col("payment_status"))
    paid = t.payments.groupBy("order_id").agg(F.count_if(status == "failed").alias("failed_payments"),
                                              F.count_if(status.isin("success", "refunded")).alias("_paid"))
    unpaid = (t.order_headers.select("order_id", "customer_id").join(sent, "order_id").join(paid, "order_id", "left")
              .where(F.coalesce("_paid", F.lit(0)) == 0))
    amounts = (t.order_lines.join(unpaid.select("order_id"), "order_id", "left_semi").distinct().groupBy("order_id")
               .agg(F.sum(F.col("quantity") * F.col("price_per_unit")).cast(REVENUE).alias("amount")))
    return unpaid.join(amounts, "order_id", "left").select(
        "order_id", "customer_id", "first_shipped", F.coalesce("failed_payments", F.lit(0)).alias("failed_payments"),
        "amount")


def monthly_trend_filled(spark: SparkSession, root: str, as_of: dt.date = TREND_AS_OF, months: int = 12) -> DataFrame:
    """Revenue of each of the last ``months`` months, 0 where nothing was sold."""
    t = Tables(spark, root)
    end, month = F.lit(as_of), F.trunc("order_date", "month").alias("month")
    sold = (sales_lines(t.order_lines, t.order_headers)
            .where((F.col("order_date") >= F.add_months(end, -months)) & (F.col("order_date") < end))
            .groupBy(month).agg(F.sum("total_sales").alias("sold")))
    step = F.expr("interval 1 month")
    calendar = spark.range(1).select(F.explode(F.sequence(F.add_months(end, -months), F.add_months(end, -1), step))
                                     .alias("month"))
    revenue = F.coalesce("sold", F.lit(0)).cast(REVENUE).alias("revenue")
    before = F.lag("revenue").over(Window.orderBy("month"))  # one row for each month
    return (calendar.join(sold, "month", "left").select("month", revenue)
            .select("month", "revenue", before.alias("prev_revenue"),
                    (F.col("revenue") - before).cast(REVENUE).alias("change")))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's orders and how many were sent, sent late and returned."""
    t = Tables(spark, root)
    headers = t.order_headers.select("order_id", "order_date", "seller_id").where(F.col("seller_id").isNotNull())
    late = F.datediff("shipping_date", "order_date") > LATE_DAYS
    sent = (t.shipments.where(F.col("shipping_date").isNotNull()).join(headers, "order_id").groupBy("order_id").agg(
        F.lit(1).alias("sent"), F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("was_late"),
        F.max((norm_key(F.col("delivery_status")) == "returned").cast("int")).alias("came_back")))
    per_seller = headers.join(sent, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sent").alias("shipped"), F.sum("was_late").alias("late"),
        F.sum("came_back").alias("returned"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "shipped", "late", "returned")]
    return (t.sellers.select("seller_id", "seller_name").join(per_seller, "seller_id", "left")
            .select("seller_id", "seller_name", *counts)
            .select("*", F.try_divide("late", "shipped").alias("late_share"),
                    F.try_divide("returned", "shipped").alias("returned_share")))


def cohort_retention(spark: SparkSession, root: str, as_of: dt.date = RETENTION_AS_OF) -> DataFrame:
    """Of the shoppers who first ordered in a month, how many order again in each later month."""
    t = Tables(spark, root)
    active = (t.order_headers.where(F.col("order_date") < F.lit(as_of))
              .join(t.shoppers.select("customer_id"), "customer_id", "left_semi")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "customer_id").groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    last = F.months_between(F.trunc(F.date_sub(F.lit(as_of), 1), "month"), F.col("cohort_month")).cast("int")
    cohorts = counts.where("months_later = 0").select(
        "cohort_month", F.col("active").alias("cohort_size"), F.explode(F.sequence(F.lit(0), last)).alias("months_later"))
    active_then = F.coalesce("active", F.lit(0))
    return cohorts.join(counts, ["cohort_month", "months_later"], "left").select(
        "cohort_month", "months_later", "cohort_size", active_then.alias("active"),
        (active_then / F.col("cohort_size")).alias("share"))
