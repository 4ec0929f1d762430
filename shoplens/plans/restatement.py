"""Published monthly revenue, restated after late orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import amount, iso_date, month_label, round_money
from shoplens.sources.tables import ShopTables
from shoplens.sources.workspace import shared_root


def restate_late_orders(t: ShopTables, target: str, previous_run: str, cutoff: str) -> DataFrame:
    """Restate the months that gained Completed revenue since ``previous_run`` (a UTC time).

    Figures are kept in ``<target>/monthly_revenue``, one folder per month. Months not yet
    published first get their figure as of the previous run; then only months whose figure
    has changed are replaced, so other files stay and a rerun writes nothing. Returns
    ``month, published_revenue, restated_revenue, added_orders`` of the months with late orders.
    """
    spark = t.shop_orders.sparkSession
    shared_root(spark)
    day = iso_date("order_date")
    orders = t.shop_orders.where((F.col("status") == "Completed") & (day <= F.lit(cutoff).cast("date"))).select(
        "order_id", month_label(day).alias("month"), (F.col("loaded_at") >= F.lit(previous_run).cast("timestamp")).alias("late")
    )
    per_order = t.order_items.where(F.col("quantity") > 0).groupBy("order_id").agg(
        F.coalesce(F.sum(amount()), F.lit(0)).alias("revenue")
    )
    # One row per calendar month.
    months = (
        per_order.join(orders, "order_id")
        .groupBy("month")
        .agg(
            round_money(F.sum(F.when(~F.col("late"), F.col("revenue")))).alias("published_revenue"),
            round_money(F.sum("revenue")).alias("restated_revenue"),
            F.count_if("late").alias("added_orders"),
        )
        .checkpoint()
    )
    path = f"{target}/monthly_revenue"

    def replace(figures: DataFrame) -> None:
        writer = figures.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(path)

    def stored() -> DataFrame:
        return spark.read.schema("revenue decimal(38,2), month string").parquet(path)

    replace(months.select("month", F.col("published_revenue").alias("revenue")).limit(0))  # makes the folder
    earlier = months.where(F.col("published_revenue").isNotNull()).join(stored(), "month", "left_anti")
    replace(earlier.select("month", F.col("published_revenue").alias("revenue")).checkpoint())
    late = months.where("added_orders > 0")
    changed = late.join(stored(), "month", "left").where(~F.col("revenue").eqNullSafe(F.col("restated_revenue")))
    replace(changed.select("month", F.col("restated_revenue").alias("revenue")).checkpoint())
    return late.select("month", "published_revenue", "restated_revenue", "added_orders").orderBy("month")
