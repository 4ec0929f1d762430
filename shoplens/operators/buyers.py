"""Distinct buyers of any run of months, from one small stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import iso_date, month_label

#: A summary keeps 2**16 registers: the standard error is 0.4 %.
REGISTERS = 16
SUMMARY = "buyers binary, month string"


def store_month_summaries(shop_orders: DataFrame, path: str) -> None:
    """Write a summary of the buyers of every month in ``shop_orders`` to ``path``, one folder per month.

    Completed orders with a customer and a valid day count. Months already stored that have no
    order here stay untouched, so a new month costs its own orders only; a month given again is
    replaced and needs all its orders.
    """
    day = iso_date("order_date")
    counted = (F.col("status") == "Completed") & F.col("customer_id").isNotNull() & day.isNotNull()
    buyers = shop_orders.where(counted).groupBy(month_label(day).alias("month")).agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("buyers"))
    writer = buyers.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(path)


def buyers_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buyers of every run of stored months: ``first_month, last_month, buyers``.

    Only the summaries are read. For each first month they are merged one after another, so a run
    of months costs one merge more than the run before it.
    """
    stored = spark.read.schema(SUMMARY).parquet(path)
    months = [F.lit(r.month) for r in stored.select("month").distinct().orderBy("month").collect()]
    first = F.explode(F.filter(F.array(*months).cast("array<string>"), lambda m: m <= F.col("month"))).alias("first_month")
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = stored.select(first, "month", "buyers").withColumn("all_buyers", F.hll_union_agg("buyers").over(so_far))
    return merged.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate("all_buyers").alias("buyers"))
