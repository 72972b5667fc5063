"""Marketplace sales reports.

All reports start from one shared projection, :func:`sales_lines`: every
distinct order line joined to its order header, with the line revenue
``quantity * price_per_unit`` as an exact decimal.  Reports aggregate *before*
joining dimensions wherever the semantics allow, so the large side of each
join is already reduced to one row per key (product, seller, customer), and a
hot key (a best-selling product, a wholesale buyer) is collapsed by partial
aggregation on the map side instead of landing in one task.

``as_of`` replaces the wall clock in every date-relative report, so a report
is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import spread_by
from quarry.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
REVENUE = "decimal(38,2)"

LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "price_per_unit"]
ORDER_COLUMNS = ["order_date", "customer_id", "seller_id", "order_status"]


def _as_of_lit(as_of) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def sales_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Distinct order lines with their order facts and ``total_sales``.

    Exact re-sent copies of a line count once.  The lines are hash-partitioned
    by ``order_id`` once; that single shuffle serves both the de-duplication
    (a partitioning on ``order_id`` already clusters identical rows) and the
    sort-merge join with the headers, so the largest table crosses the network
    only once.  Lines naming an unknown order drop in the inner join.
    """
    lines = spread_by(order_lines.select(*LINE_COLUMNS), "order_id").distinct()
    headers = order_headers.select("order_id", *ORDER_COLUMNS)
    return (lines.join(headers, "order_id", "inner")
            .select(*LINE_COLUMNS,
                    (F.col("quantity") * F.col("price_per_unit")).cast(REVENUE)
                    .alias("total_sales"),
                    *ORDER_COLUMNS))


def _lines(t: Tables) -> DataFrame:
    return sales_lines(t.order_lines, t.order_headers)


def _top_by_revenue(df: DataFrame, key: str, k: int) -> DataFrame:
    return df.orderBy(F.col("revenue").desc_nulls_last(), F.col(key).asc()).limit(k)


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue, with distinct line and order counts."""
    per_product = lines.groupBy("product_id").agg(
        F.sum("total_sales").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"))
    joined = per_product.join(products.select("product_id", "product_name"), "product_id")
    return _top_by_revenue(joined, "product_id", k).select(
        "product_id", "product_name", "revenue", "line_count", "order_count")


def category_contribution(lines: DataFrame, products: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Revenue per category and its share of the revenue of all lines."""
    total = lines.agg(F.sum("total_sales").cast("double")).scalar()
    per_product = lines.groupBy("product_id").agg(F.sum("total_sales").alias("rev"))
    per_category = (per_product.join(products.select("product_id", "category_id"), "product_id")
                    .groupBy("category_id").agg(F.sum("rev").cast(REVENUE).alias("revenue")))
    return (per_category.join(categories.select("category_id", "category_name"), "category_id")
            .select("category_id", "category_name", "revenue",
                    F.try_divide(F.col("revenue").cast("double") * 100.0, total).alias("pct")))


def never_ordered(shoppers: DataFrame, headers: DataFrame) -> DataFrame:
    """Registered shoppers that appear in no order."""
    buyers = headers.select("customer_id").where(F.col("customer_id").isNotNull())
    return (shoppers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "first_name", "last_name"))


def monthly_trend(lines: DataFrame, as_of=AS_OF, months: int = 12) -> DataFrame:
    """Revenue per calendar month in the trailing window, with the change
    from the previous present month.  Empty months are not filled."""
    end = _as_of_lit(as_of)
    recent = lines.where((F.col("order_date") >= F.add_months(end, -months))
                         & (F.col("order_date") < end))
    monthly = recent.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_sales").cast(REVENUE).alias("revenue"))
    # at most `months` rows reach this window, so one partition is fine
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return monthly.select("month", "revenue", prev.alias("prev_revenue"),
                          (F.col("revenue") - prev).cast(REVENUE).alias("change"))


def best_category_by_state(lines: DataFrame, shoppers: DataFrame, products: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Highest-revenue category per shopper state (state as stored), ties kept."""
    per_cust_cat = (lines.select("customer_id", "product_id", "total_sales")
                    .join(products.select("product_id", "category_id"), "product_id")
                    .groupBy("customer_id", "category_id")
                    .agg(F.sum("total_sales").alias("rev")))
    per_state = (per_cust_cat.join(shoppers.select("customer_id", "state"), "customer_id")
                 .groupBy("state", "category_id")
                 .agg(F.sum("rev").cast(REVENUE).alias("revenue"))
                 .join(categories.select("category_id", "category_name"), "category_id"))
    best = F.max("revenue").over(Window.partitionBy("state"))
    return (per_state.withColumn("_best", best)
            .where(F.col("revenue") == F.col("_best"))
            .select("state", "category_id", "category_name", "revenue"))


def lifetime_spend(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total revenue per buying shopper (namesakes stay separate)."""
    per_customer = lines.groupBy("customer_id").agg(
        F.sum("total_sales").cast(REVENUE).alias("lifetime_spend"))
    return (per_customer.join(shoppers.select("customer_id", "first_name", "last_name"),
                              "customer_id")
            .select("customer_id", "first_name", "last_name", "lifetime_spend"))


def shipping_delays(shipments: DataFrame, headers: DataFrame, shoppers: DataFrame,
                    days: int = 7) -> DataFrame:
    """Shipments sent more than ``days`` calendar days after the order."""
    ships = shipments.select("shipping_id", "order_id", "shipping_date").where(
        F.col("shipping_date").isNotNull())
    orders = headers.select("order_id", "customer_id", "order_date").where(
        F.col("order_date").isNotNull())
    delayed = (ships.join(orders, "order_id")
               .withColumn("delay_days", F.datediff("shipping_date", "order_date"))
               .where(F.col("delay_days") > days))
    return (delayed.join(shoppers.select("customer_id", "first_name", "last_name"),
                         "customer_id", "left")
            .select("shipping_id", "order_id", "customer_id", "first_name", "last_name",
                    "order_date", "shipping_date", "delay_days"))


def payment_rates(payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Payments per status (NULL its own group) and the share of all payments."""
    total = payments.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (payments.select("order_id", "payment_status")
            .join(headers.select("order_id"), "order_id")
            .groupBy("payment_status").agg(F.count(F.lit(1)).alias("payment_count"))
            .select("payment_status", "payment_count",
                    F.try_divide(F.col("payment_count") * 100.0, total).alias("pct")))


def top_sellers(lines: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the most revenue, with distinct line and order counts."""
    per_seller = lines.groupBy("seller_id").agg(
        F.sum("total_sales").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"))
    joined = per_seller.join(sellers.select("seller_id", "seller_name"), "seller_id")
    return _top_by_revenue(joined, "seller_id", k).select(
        "seller_id", "seller_name", "revenue", "line_count", "order_count")


def profit_margin(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per product.

    Cost is per product, so ``Σ(revenue − cogs·quantity)`` over lines with a
    revenue equals ``Σrevenue − cogs·Σquantity``; lines are therefore reduced
    to one row per product before the catalog join.
    """
    has_rev = F.col("total_sales").isNotNull()
    per_product = lines.groupBy("product_id").agg(
        F.sum("total_sales").alias("rev"),
        F.sum(F.when(has_rev, F.col("quantity"))).alias("qty"),
        F.count(F.when(has_rev, F.lit(1))).alias("n_rev"))
    profit = F.when((F.col("n_rev") > 0) & F.col("cogs").isNotNull(),
                    F.col("rev") - F.col("cogs") * F.col("qty"))
    return (per_product.join(products.select("product_id", "product_name", "cogs"),
                             "product_id")
            .select("product_id", "product_name",
                    F.col("rev").cast(REVENUE).alias("revenue"),
                    profit.cast(REVENUE).alias("profit"))
            .withColumn("margin_pct", F.try_divide(F.col("profit").cast("double") * 100.0,
                                                   F.nullif(F.col("revenue"), F.lit(0))
                                                   .cast("double"))))


def inactive_sellers(lines: DataFrame, headers: DataFrame, sellers: DataFrame,
                     as_of=AS_OF, months: int = 6) -> DataFrame:
    """Sellers with past sales but no order since ``as_of`` minus ``months``."""
    cutoff = F.add_months(_as_of_lit(as_of), -months)
    recent = headers.where((F.col("order_date") >= cutoff) & F.col("seller_id").isNotNull()) \
        .select("seller_id")
    history = lines.groupBy("seller_id").agg(
        F.max("order_date").alias("last_sale_date"),
        F.max("total_sales").cast(REVENUE).alias("max_line_amount"))
    return (history.join(recent, "seller_id", "left_anti")
            .join(sellers.select("seller_id", "seller_name"), "seller_id")
            .select("seller_id", "seller_name", "last_sale_date", "max_line_amount"))


def top_customers_by_state(lines: DataFrame, shoppers: DataFrame, n: int = 5) -> DataFrame:
    """Shoppers dense-ranked by line count within their state; ranks up to n."""
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_sales").cast(REVENUE).alias("revenue"))
    joined = per_customer.join(
        shoppers.select("customer_id", "first_name", "last_name", "state"), "customer_id")
    rank = F.dense_rank().over(Window.partitionBy("state").orderBy(F.col("line_count").desc()))
    return (joined.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("state", "customer_id", "first_name", "last_name", "line_count",
                    "revenue", "rank"))


def returning_rate(headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Share of buying shoppers with more than one distinct order."""
    orders = headers.select("customer_id", "order_id").join(
        shoppers.select("customer_id"), "customer_id", "left_semi")
    per_customer = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n"))
    return per_customer.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") > 1).alias("returning")).select(
        "buyers", "returning",
        F.try_divide(F.col("returning") * 100.0, F.col("buyers")).alias("pct"))


def churn_rate(headers: DataFrame, shoppers: DataFrame, as_of=AS_OF,
               months: int = 6) -> DataFrame:
    """Share of all registered shoppers whose last order precedes the cutoff."""
    cutoff = F.add_months(_as_of_lit(as_of), -months)
    last = headers.groupBy("customer_id").agg(F.max("order_date").alias("last"))
    return (shoppers.select("customer_id").join(last, "customer_id", "left")
            .agg(F.count(F.lit(1)).alias("registered"),
                 F.count_if(F.col("last") < cutoff).alias("churned"))
            .select("registered", "churned",
                    F.try_divide(F.col("churned") * 100.0, F.col("registered")).alias("pct")))


def orders_above_mean(lines: DataFrame) -> DataFrame:
    """Orders whose revenue total exceeds the mean order total."""
    totals = (lines.groupBy("order_id")
              .agg(F.sum("total_sales").cast(REVENUE).alias("order_total"))
              .where(F.col("order_total").isNotNull()))
    mean = totals.agg(F.avg("order_total")).scalar()
    return totals.where(F.col("order_total") > mean)


# ---------------------------------------------------------------- jobs

def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def sales_top_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return top_products(_lines(t), t.product_catalog)


def sales_category_contribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return category_contribution(_lines(t), t.product_catalog, t.shop_categories)


def sales_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return never_ordered(t.shoppers, t.order_headers)


def sales_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(_lines(_t(spark, root)))


def sales_best_category_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return best_category_by_state(_lines(t), t.shoppers, t.product_catalog, t.shop_categories)


def sales_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifetime_spend(_lines(t), t.shoppers)


def sales_shipping_delays(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return shipping_delays(t.shipments, t.order_headers, t.shoppers)


def sales_payment_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return payment_rates(t.payments, t.order_headers)


def sales_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return top_sellers(_lines(t), t.sellers)


def sales_profit_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit_margin(_lines(t), t.product_catalog)


def sales_inactive_sellers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inactive_sellers(_lines(t), t.order_headers, t.sellers)


def sales_top_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return top_customers_by_state(_lines(t), t.shoppers)


def sales_returning_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return returning_rate(t.order_headers, t.shoppers)


def sales_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return churn_rate(t.order_headers, t.shoppers)


def sales_orders_above_mean(spark: SparkSession, root: str) -> DataFrame:
    return orders_above_mean(_lines(_t(spark, root)))


def sales_lines_table(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _lines(t).select(*LINE_COLUMNS, "total_sales", *ORDER_COLUMNS)


REPORTS = {
    "top_products": sales_top_products,
    "category_contribution": sales_category_contribution,
    "never_ordered": sales_never_ordered,
    "monthly_trend": sales_monthly_trend,
    "best_category_by_state": sales_best_category_by_state,
    "lifetime_spend": sales_lifetime_spend,
    "shipping_delays": sales_shipping_delays,
    "payment_rates": sales_payment_rates,
    "top_sellers": sales_top_sellers,
    "profit_margin": sales_profit_margin,
    "inactive_sellers": sales_inactive_sellers,
    "top_customers_by_state": sales_top_customers_by_state,
    "returning_rate": sales_returning_rate,
    "churn_rate": sales_churn_rate,
}
