"""The management report: a line-level fact table and the summaries built on it.

:func:`sales_fact` denormalises each order line with its order, account and
product, tidies the labels and rounds a line total. The summaries read that fact
table: monthly and per-category completed revenue, per-line quality flags and
their counts. Nothing is capped by default; ``limit=1500`` reproduces the slice
of earliest lines the shop's original workbook was built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import fold_key, iso_date, month_label, rounded_ratio, strip_spaces
from shoplens.functions.numeric import MONEY
from shoplens.plans.dealing import deal, tasks_for
from shoplens.sources.tables import ShopTables

COMPLETED = "Completed"
FLAG, OK = "FLAG", "ok"
FIRST_LINE = "is_first_line_of_order"
FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "order_month",
    "status",
    "customer_id",
    "customer_name",
    "city",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "line_total",
]


def _zero_money():
    return F.lit(0).cast(MONEY)


def sales_fact(t: ShopTables, limit: int | None = None) -> DataFrame:
    """One row per order line whose order, account and product all exist.

    Every status and every quantity stays. ``order_date`` is the strictly parsed
    ISO day (NULL otherwise) and ``order_month`` its ``yyyy-MM``; the name is
    trimmed of spaces; city and category are trimmed of spaces and lower-cased;
    ``line_total`` is ``quantity * unit_price`` rounded per line. With ``limit``,
    only the earliest lines by order day (NULL first), then line id, are kept.

    Orders meet their accounts before they meet the (larger) line table, so the
    hot counter-sales account is joined at order grain; lines meet their product
    first. Either order shuffles the lines twice on a large cluster, and this one
    leaves the lines as the streamed side of every join, so only the smaller
    sides are candidates for broadcasting. Large tables meet at a fixed number of
    lines per task, which also bounds what is then grouped by order.
    """
    tasks = tasks_for(t.order_items)
    day = iso_date("order_date")
    customers = t.customers.select(
        "customer_id",
        strip_spaces("full_name").alias("customer_name"),
        fold_key("city").alias("city"),
    )
    orders = t.shop_orders.select(
        "order_id", day.alias("order_date"), month_label(day).alias("order_month"), "status", "customer_id"
    ).join(customers, "customer_id")
    products = t.products.select("product_id", "product_name", fold_key("category").alias("category"))
    items = t.order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    fact = (
        deal(items.join(products, "product_id"), tasks, "order_id")
        .join(deal(orders, tasks, "order_id"), "order_id")
        .withColumn(
            "line_total", F.round(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(23,2)")
        )
        .select(*FACT_COLUMNS)
    )
    if limit is not None:
        fact = fact.orderBy(F.col("order_date").asc_nulls_first(), F.col("order_item_id").asc()).limit(limit)
    return fact


def with_first_line_flag(fact: DataFrame) -> DataFrame:
    """Add ``is_first_line_of_order``: 1 on the lowest surviving line id of each order, else 0.

    Lines already dropped from the fact (unknown products or accounts, or a cap)
    do not count, so summing the flag counts the fact's distinct orders. An order
    has a handful of lines, and the fact is already partitioned by order.
    """
    first = F.min("order_item_id").over(Window.partitionBy("order_id"))
    return fact.withColumn(FIRST_LINE, (F.col("order_item_id") == first).cast("int"))


def first_line_flag(fact: DataFrame) -> DataFrame:
    """``order_item_id, order_id, is_first_line_of_order`` for every fact line."""
    return with_first_line_flag(fact).select("order_item_id", "order_id", FIRST_LINE)


def _completed_sum(col: str) -> F.Column:
    return F.sum(F.when(F.col("status") == COMPLETED, F.col(col)))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Completed revenue, orders, average order value and growth fraction per month.

    Months come from fact rows of any status, so a month without Completed orders
    shows zeros. ``order_count`` is the number of distinct Completed orders of the
    month, which is what summing the first-line flags of its Completed rows
    gives. Lines are first summed per order (an order has one month and one
    status), so the month totals aggregate one row per order. Growth is a
    fraction at six places on the nearest earlier month row: NULL first, 0 on a
    zero base.
    """
    per_order = (
        fact.where(F.col("order_month").isNotNull())
        .groupBy("order_month", "order_id", "status")
        .agg(F.sum("line_total").alias("line_total"))
    )
    completed = F.col("status") == COMPLETED
    per_month = per_order.groupBy(F.col("order_month").alias("month")).agg(
        F.coalesce(_completed_sum("line_total"), _zero_money()).cast(MONEY).alias("completed_revenue"),
        F.count_if(completed).cast("bigint").alias("order_count"),
    )
    # One row per month: a bounded table, so one ordered window is fine.
    prev = F.lag("completed_revenue").over(Window.orderBy("month"))
    rev = F.col("completed_revenue")
    avg = F.round(F.try_divide(rev.cast("decimal(24,2)"), F.col("order_count").cast("decimal(24,2)")), 2)
    growth = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.lit(0.0))
        .otherwise(rounded_ratio(rev - prev, prev, 6))
    )
    return per_month.select(
        "month",
        "completed_revenue",
        "order_count",
        F.coalesce(avg, F.lit(0)).cast(MONEY).alias("avg_order_value"),
        growth.alias("mom_growth"),
    ).orderBy("month")


def category_summary(fact: DataFrame) -> DataFrame:
    """Completed revenue and share per category of the fact, then a closing ``TOTAL`` row.

    Categories come from rows of any status (NULL is its own row). Lines are summed
    per category first; a ``rollup`` of those few rows then adds the grand total. Shares are
    fractions at six places, 0 on a zero total, taken over the rolled-up rows
    (one per category). The ``TOTAL`` row carries the sum and a NULL share. With
    no fact rows the output is empty.
    """
    per_category = fact.groupBy("category").agg(_completed_sum("line_total").cast(MONEY).alias("revenue"))
    rolled = per_category.rollup("category").agg(
        F.coalesce(F.sum("revenue"), _zero_money()).cast(MONEY).alias("revenue"),
        F.grouping("category").alias("_is_total"),
    )
    is_total = F.col("_is_total") == 1
    # One row per category plus the total: bounded by the categories.
    total = F.max(F.when(is_total, F.col("revenue"))).over(Window.partitionBy())
    share = F.when(total == 0, F.lit(0.0)).otherwise(rounded_ratio(F.col("revenue"), total, 6))
    return rolled.select(
        F.when(is_total, F.lit("TOTAL")).otherwise(F.col("category")).alias("category"),
        "revenue",
        F.when(is_total, F.lit(None).cast("double")).otherwise(share).alias("revenue_share"),
        "_is_total",
    ).orderBy("_is_total", "category").drop("_is_total")


def row_quality_flags(fact: DataFrame) -> DataFrame:
    """Per fact line: ``FLAG`` for a negative quantity and for a NULL or non-positive charged price."""
    bad_price = F.col("unit_price").isNull() | (F.col("unit_price") <= 0)
    return fact.select(
        "order_item_id",
        F.when(F.col("quantity") < 0, FLAG).otherwise(OK).alias("negative_quantity"),
        F.when(bad_price, FLAG).otherwise(OK).alias("bad_price"),
    )


def flag_summary(flags: DataFrame) -> DataFrame:
    """One row counting the lines flagged for negative quantity and for bad charged price."""
    return flags.agg(
        F.count_if(F.col("negative_quantity") == FLAG).cast("bigint").alias("negative_qty_rows"),
        F.count_if(F.col("bad_price") == FLAG).cast("bigint").alias("bad_price_rows"),
    )


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue and distinct orders per (month, normalised category) of the fact.

    Lines are first summed per (month, category, order), leaving one row per
    order in each cell for the order count.
    """
    per_order = (
        fact.where((F.col("status") == COMPLETED) & F.col("order_month").isNotNull())
        .groupBy("order_month", "category", "order_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    return (
        per_order.groupBy("order_month", "category")
        .agg(
            F.coalesce(F.sum("revenue"), _zero_money()).cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
        )
        .orderBy("order_month", "category")
    )


def city_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue, distinct orders and distinct buying accounts per normalised city.

    Lines are first summed per order (an order has one account and so one city),
    which leaves one row per order for the distinct counts.
    """
    per_order = (
        fact.where(F.col("status") == COMPLETED)
        .groupBy("city", "order_id", "customer_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    return (
        per_order.groupBy("city")
        .agg(
            F.coalesce(F.sum("revenue"), _zero_money()).cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
            F.count_distinct("customer_id").cast("bigint").alias("customer_count"),
        )
        .orderBy("city")
    )


def category_month_share(fact: DataFrame) -> DataFrame:
    """Each normalised category's share of its month's Completed revenue, from the fact.

    One row per (month, category) with a Completed line and a non-NULL month;
    ``revenue_share`` is the fraction of the month's revenue at six places, 0
    when the month's revenue is 0. Month totals come from the per-category rows
    (bounded by months times categories), not from a second pass over the fact.
    """
    per_cell = (
        fact.where((F.col("status") == COMPLETED) & F.col("order_month").isNotNull())
        .groupBy("order_month", "category")
        .agg(F.coalesce(F.sum("line_total"), _zero_money()).cast(MONEY).alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    share = F.when(month_total == 0, F.lit(0.0)).otherwise(rounded_ratio(F.col("revenue"), month_total, 6))
    return per_cell.select("order_month", "category", "revenue", share.alias("revenue_share")).orderBy(
        "order_month", "category"
    )
