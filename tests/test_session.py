"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans.orders import bought_together
from quarry.plans.sales import sales_lines
from quarry.session import right_size, spread_by


def test_spread_by_bounds_the_rows_of_a_task(spark):
    rows = spark.range(40_000).select((F.col("id") % 9_000).alias("key"), "id")
    spread = spread_by(rows, "key", 1_000).groupBy(F.spark_partition_id().alias("part")).agg(F.count("id").alias("n"))
    assert spread.count() == 40
    assert spread.agg(F.max("n")).first()[0] < 2_000


def test_tasks_of_line_reports_do_not_grow_with_the_table(spark):
    lines = spark.range(8_000_000).select(
        F.col("id").alias("order_item_id"), (F.col("id") / 4).cast("long").alias("order_id"),
        (F.col("id") % 7).alias("product_id"), F.lit(1).alias("quantity"), F.lit(2).cast("decimal(12,2)").alias("price_per_unit"))
    headers = spark.createDataFrame([], "order_id long, order_date date, customer_id long, seller_id long, order_status string")
    assert "REPARTITION_BY_NUM" in sales_lines(lines, headers)._jdf.queryExecution().executedPlan().toString()


def test_learners_use_all_cores_on_a_table_of_medium_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert right_size(spark.range(0, 14_000, 1, cores + 2)).rdd.getNumPartitions() == 1
    assert right_size(spark.range(0, 15_000 * cores, 1, cores + 2)).rdd.getNumPartitions() == cores


def test_tasks_that_count_product_pairs_do_not_grow_with_the_pairs(spark):
    lines = spark.range(8_000_000).select((F.col("id") / 4).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    assert "REPARTITION_BY_NUM" in bought_together(lines)._jdf.queryExecution().executedPlan().toString()
