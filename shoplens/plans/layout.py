"""A physical layout for the date-range spend query.

Orders are written partitioned by order month, so a date-range filter reads only
the months it needs, and both orders and lines are bucketed and sorted by
``order_id``, so the line-to-order join and the per-order aggregation run without moving
the lines. Each month has files of its own, so small months get fewer buckets of orders than
there are of lines; the orders of the months asked for are then dealt anew to meet their lines. This replaces the indexes a
single-machine database would add for the same query.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import iso_date, month_label
from shoplens.operators.analytics import spend_by_customer
from shoplens.sources.tables import ShopTables


def bucket_count(lines: int, lines_per_bucket: int = 4_000_000) -> int:
    """Buckets for so many order lines: a power of two from 8 to 65,536, under Spark's limit of 100,000."""
    return min(65_536, max(8, 1 << max(0, -(-lines // lines_per_bucket) - 1).bit_length()))


def order_bucket_count(orders: DataFrame, buckets: int, orders_per_file: int = 5_000_000) -> int:
    """Buckets for ``orders``, so that a month's files are filled: a power of two up to ``buckets``."""
    size = orders.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(month_label(iso_date("order_date"))).alias("months")).first()
    return min(buckets, bucket_count(size.n // max(1, size.months), orders_per_file))


def write_clustered(t: ShopTables, target: str, buckets: int = 64, order_buckets: int | None = None) -> tuple[str, str]:
    """Write the orders and lines layouts under ``target``; return their catalog table names.

    Orders get an ``order_month`` partition column (``yyyy-MM`` of the strict ISO
    date; unparsable and NULL dates share the NULL partition). The tables are
    registered in the session catalog under names that follow from ``target``, so writing
    there again replaces them. ``order_buckets`` (by default ``buckets``) must divide ``buckets``.
    """
    order_buckets = order_buckets or buckets
    place = hashlib.sha256(target.rstrip("/").encode()).hexdigest()[:12]
    orders_name, items_name = f"shoplens_orders_{place}", f"shoplens_items_{place}"
    # Each bucket of a month goes to one task whole (by the same hash as bucketing), so it is one file.
    # A task sorts a few of them, not a bucket of all months, which would grow with the history.
    orders = t.shop_orders.withColumn("order_month", month_label(iso_date("order_date"))).repartition(
        "order_month", F.pmod(F.hash("order_id"), F.lit(order_buckets))
    )
    (
        orders.write.mode("overwrite")
        .partitionBy("order_month")
        .bucketBy(order_buckets, "order_id")
        .sortBy("order_id")
        .option("path", f"{target.rstrip('/')}/shop_orders")
        .saveAsTable(orders_name)
    )
    (
        t.order_items.repartition(buckets, "order_id")
        .write.mode("overwrite")
        .bucketBy(buckets, "order_id")
        .sortBy("order_id")
        .option("path", f"{target.rstrip('/')}/order_items")
        .saveAsTable(items_name)
    )
    return orders_name, items_name


def clustered_spend(
    spark: SparkSession,
    orders_table: str,
    items_table: str,
    start: str = "2023-06-01",
    end: str = "2023-12-31",
) -> DataFrame:
    """Spend per customer in ``[start, end]`` read from the clustered layout.

    The month filter prunes partitions; the exact date test of
    :func:`spend_by_customer` still decides which orders count.
    """
    orders = spark.table(orders_table).where(
        F.col("order_month").between(F.lit(start[:7]), F.lit(end[:7]))
    )
    return spend_by_customer(orders.drop("order_month"), spark.table(items_table), start, end)
