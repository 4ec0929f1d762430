"""Business analyses over the raw shop tables.

Each analysis keeps its own rule for which lines count as revenue (they do not
agree, and one shared "clean sales" view would change their answers):

================================  ==========  ==========  ===============  ===============
analysis                          qty <= 0    future day  unknown account  unknown product
================================  ==========  ==========  ===============  ===============
monthly_revenue_growth            dropped     by cutoff   kept             kept
top_customers / ranking           dropped     kept        dropped          kept
cohort_retention                  not read    kept        dropped          not read
category_pareto                   dropped     kept        kept             dropped
purchase_intervals                not read    kept        kept             not read
customer_spend                    nets off    by range    kept             kept
================================  ==========  ==========  ===============  ===============

Only orders whose status is exactly ``'Completed'`` count anywhere. Money stays
in exact decimals until the final rounding (half away from zero).

Plans aggregate before they join whenever the grain allows it: lines are summed
per order, per product or per account first, so a hot account or best-selling
product becomes a single row before it meets a dimension table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    amount,
    iso_date,
    month_index,
    month_label,
    round_money,
    rounded_ratio,
    strip_spaces,
)
from shoplens.plans.ordering import global_rank
from shoplens.sources.tables import ShopTables

COMPLETED = "Completed"


def _completed(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status") == F.lit(COMPLETED))


def _date_on_or_before(text: str, day: str) -> Column:
    """Strict ISO day on or before ``day``.

    A valid ISO text sorts like its date, so the plain text comparison is implied
    by the exact test; it is kept because Parquet can skip row groups with it.
    """
    return (F.col(text) <= F.lit(day)) & (iso_date(text) <= F.lit(day).cast("date"))


def _date_between(text: str, start: str, end: str) -> Column:
    """Strict ISO day within ``[start, end]``, with a text pre-filter Parquet can push down."""
    exact = iso_date(text).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.col(text).between(F.lit(start), F.lit(end)) & exact


def monthly_revenue_growth(t: ShopTables, cutoff: str = "2025-12-31") -> DataFrame:
    """Completed revenue per calendar month and percent change on the previous month present.

    Lines of Completed orders with quantity above 0 dated on or before ``cutoff``
    count; unknown accounts and products count too. ``revenue`` is rounded to two
    places before growth is taken; ``mom_growth_pct`` is NULL for the first month
    or a zero base. Gaps between months are not filled.
    """
    orders = _completed(t.shop_orders).where(_date_on_or_before("order_date", cutoff))
    orders = orders.select("order_id", month_label(iso_date("order_date")).alias("month"))
    items = t.order_items.where(F.col("quantity") > 0).select("order_id", amount().alias("amount"))
    per_order = items.groupBy("order_id").agg(F.sum("amount").alias("amount"))
    monthly = (
        per_order.join(orders, "order_id")
        .groupBy("month")
        .agg(round_money(F.sum("amount")).alias("revenue"))
    )
    # At most one row per calendar month: a bounded table, so one ordered window is fine.
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "month",
        "revenue",
        prev.alias("prev_month_revenue"),
        rounded_ratio(F.col("revenue") - prev, prev, 2, factor=100).alias("mom_growth_pct"),
    ).orderBy("month")


def account_revenue(t: ShopTables) -> DataFrame:
    """Completed lifetime revenue per existing account (quantity above 0 only).

    Returns ``customer_id, customer_name, lifetime_revenue`` with one row per
    account that has a counted line. Re-registered people are separate accounts.
    """
    orders = _completed(t.shop_orders).select("order_id", "customer_id")
    items = t.order_items.where(F.col("quantity") > 0).select("order_id", amount().alias("amount"))
    per_order = items.groupBy("order_id").agg(F.sum("amount").alias("amount"))
    per_account = (
        per_order.join(orders, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("amount"))
    )
    accounts = t.customers.select("customer_id", strip_spaces("full_name").alias("customer_name"))
    return per_account.join(accounts, "customer_id").select(
        "customer_id", "customer_name", round_money(F.col("amount")).alias("lifetime_revenue")
    )


def _with_share(df: DataFrame, total: Column) -> DataFrame:
    return df.withColumn(
        "pct_of_total_revenue", rounded_ratio(F.col("lifetime_revenue"), total, 2, factor=100)
    )


def _revenue_desc() -> Column:
    return F.col("lifetime_revenue").desc_nulls_last()


def customer_revenue_ranking(t: ShopTables) -> DataFrame:
    """Every account with completed revenue, ranked, with its share of all revenue.

    ``revenue_rank`` is SQL ``RANK()`` by lifetime revenue descending (ties share
    a rank, NULL revenue last), computed over range partitions so that no single
    task holds every account. The share is of the sum of all rounded revenues,
    which comes from the same pass as the ranks.
    """
    ranked = global_rank(
        account_revenue(t), [_revenue_desc()], "revenue_rank", total_of="lifetime_revenue", total_col="_total"
    )
    return _with_share(ranked, F.col("_total")).select(
        "customer_id", "customer_name", "lifetime_revenue", "revenue_rank", "pct_of_total_revenue"
    )


def top_customers(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest completed lifetime revenue, with rank and share.

    Exactly the first ``n`` rows of :func:`customer_revenue_ranking` by rank, then
    ``customer_id``: only the kept rows are ranked, since a rank counts the rows above.
    """
    revenue = account_revenue(t)
    total = revenue.agg(F.sum("lifetime_revenue")).scalar()
    kept = revenue.orderBy(_revenue_desc(), "customer_id").limit(n)
    ranked = kept.withColumn("revenue_rank", F.rank().over(Window.orderBy(_revenue_desc())).cast("bigint"))
    return (
        _with_share(ranked, total)
        .select("customer_id", "customer_name", "lifetime_revenue", "revenue_rank", "pct_of_total_revenue")
        .orderBy("revenue_rank", "customer_id")
    )


def _cohorts(t: ShopTables) -> DataFrame:
    signup = iso_date("signup_date")
    return t.customers.select(
        "customer_id",
        month_label(signup).alias("cohort_month"),
        month_index(signup).alias("cohort_index"),
    ).where(F.col("cohort_month").isNotNull())


def _retention(active: DataFrame, cohorts: DataFrame) -> DataFrame:
    # One row per signup month: bounded by the calendar, so broadcasting it is safe.
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(F.broadcast(sizes), "cohort_month")
        .select(
            "cohort_month",
            F.col("month_number").cast("int").alias("month_number"),
            F.col("active_customers").cast("bigint").alias("active_customers"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            rounded_ratio(F.col("active_customers"), F.col("cohort_size"), 1, factor=100, scale=0).alias(
                "retention_pct"
            ),
        )
        .orderBy("cohort_month", "month_number")
    )


def _order_months(t: ShopTables) -> DataFrame:
    day = iso_date("order_date")
    return (
        _completed(t.shop_orders)
        .where(F.col("customer_id").isNotNull() & day.isNotNull())
        .select("customer_id", month_index(day).alias("order_index"))
    )


def cohort_retention(t: ShopTables, max_month: int = 6) -> DataFrame:
    """Share of each signup-month cohort placing a Completed order 0..``max_month`` months later.

    The month number is the difference of ``12 * year + month`` (the day is
    ignored). Activity is deduplicated to (account, month) before the join, which
    also caps a hot account at one row per month. Cohort size counts every
    account of the cohort, including those that never ordered.
    """
    cohorts = _cohorts(t)
    activity = _order_months(t).distinct()
    active = (
        activity.join(cohorts, "customer_id")
        .withColumn("month_number", F.col("order_index") - F.col("cohort_index"))
        .where(F.col("month_number").between(0, max_month))
        # (account, month) pairs are distinct and an account has one cohort,
        # so counting rows counts distinct accounts.
        .groupBy("cohort_month", "month_number")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return _retention(active, cohorts)


def approx_cohort_retention(t: ShopTables, max_month: int = 6, rsd: float = 0.005) -> DataFrame:
    """Cohort retention with HyperLogLog++ estimates of the distinct active accounts.

    The set of cells and every cohort size are exact; ``active_customers`` is an
    estimate with relative standard deviation ``rsd``. A busy account meets its
    cohort once a month, and sketches are merged map-side after that.
    """
    cohorts = _cohorts(t)
    active = (
        _order_months(t)
        .distinct()
        .join(cohorts, "customer_id")
        .withColumn("month_number", F.col("order_index") - F.col("cohort_index"))
        .where(F.col("month_number").between(0, max_month))
        .groupBy("cohort_month", "month_number")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
    )
    return _retention(active, cohorts)


def category_pareto(t: ShopTables) -> DataFrame:
    """Completed revenue per raw category label, descending, with running total and share.

    Groups on the label exactly as stored (case, spaces and spelling count; NULL
    is one row). Lines of unknown products drop; unknown accounts count. The
    running total is a ROWS frame over revenue descending, then category by code
    point with NULL last, so tied revenues accumulate one row at a time.
    """
    completed = _completed(t.shop_orders).select("order_id")
    items = t.order_items.where(F.col("quantity") > 0).select(
        "order_id", "product_id", amount().alias("amount")
    )
    per_product = (
        items.join(completed, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_category = (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(round_money(F.sum("amount")).alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    # One row per category label: a small table, so plain windows are fine here.
    upwards = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_category.select(
        "category",
        "revenue",
        F.sum("revenue").over(upwards).alias("running_total"),
        F.sum("revenue").over(Window.partitionBy()).alias("_total"),
    )
    return running.select(
        "category",
        "revenue",
        F.col("running_total").cast("decimal(38,2)").alias("running_total"),
        rounded_ratio(F.col("running_total"), F.col("_total"), 1, factor=100).alias("running_pct_of_total"),
    ).orderBy(*order)


def purchase_intervals_all(t: ShopTables, min_gaps: int = 3) -> DataFrame:
    """Mean gap in days between distinct Completed order days, per customer with ``min_gaps`` gaps.

    Same-day orders collapse into one day. The gaps between consecutive days add
    up to the span from the first to the last day, so the mean is
    ``(last - first) / (days - 1)``: an aggregation, not a per-customer window.
    It is rounded to one place half away from zero in exact integer arithmetic.
    Unknown accounts and future dates count.
    """
    day = iso_date("order_date")
    days = (
        _completed(t.shop_orders)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", day.alias("day"))
        .where(F.col("day").isNotNull())
    )
    per_customer = (
        days.groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("distinct_days"),
        )
    )
    spans = per_customer.select(
        "customer_id",
        F.datediff("last_day", "first_day").cast("bigint").alias("span"),
        (F.col("distinct_days") - 1).cast("bigint").alias("gaps"),
    ).where(F.col("gaps") >= min_gaps)
    # round(span / gaps, 1) half up, exactly: floor((20 * span + gaps) / (2 * gaps)) / 10.
    tenths = F.expr("(20 * span + gaps) div (2 * gaps)")
    return spans.select(
        "customer_id",
        (tenths / F.lit(10.0)).cast("double").alias("avg_days_between_orders"),
        F.col("gaps").alias("repeat_order_count"),
    )


def purchase_intervals(t: ShopTables, min_gaps: int = 3, n: int = 15) -> DataFrame:
    """The ``n`` customers with the shortest mean gap between distinct Completed order days."""
    return purchase_intervals_all(t, min_gaps).orderBy("avg_days_between_orders", "customer_id").limit(n)


def spend_by_customer(
    orders: DataFrame, items: DataFrame, start: str = "2023-06-01", end: str = "2023-12-31"
) -> DataFrame:
    """Line count and exact spend per customer for Completed orders dated in ``[start, end]``.

    ``order_count`` counts **lines**, not orders, as the shop's report always has.
    Every quantity counts, so negative lines net off; ``total_spent`` is the exact
    unrounded sum (NULL prices add nothing). Orders with a NULL account form one
    row with ``customer_id`` NULL.
    """
    o = _completed(orders).where(_date_between("order_date", start, end)).select("order_id", "customer_id")
    lines = items.select("order_id", amount().alias("amount"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )
    return (
        per_order.join(o, "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("lines").cast("bigint").alias("order_count"),
            F.sum("amount").cast("decimal(38,2)").alias("total_spent"),
        )
    )


def customer_spend(t: ShopTables, start: str = "2023-06-01", end: str = "2023-12-31") -> DataFrame:
    """:func:`spend_by_customer` over the shop tables."""
    return spend_by_customer(t.shop_orders, t.order_items, start, end)


def _active_orders(t: ShopTables) -> DataFrame:
    day = iso_date("order_date")
    return (
        _completed(t.shop_orders)
        .where(F.col("customer_id").isNotNull() & day.isNotNull())
        .select("customer_id", month_label(day).alias("month"))
    )


def monthly_active_customers(t: ShopTables) -> DataFrame:
    """Distinct customers (unknown ids included) placing a Completed order, per month."""
    return (
        _active_orders(t)
        .groupBy("month")
        .agg(F.count_distinct("customer_id").cast("bigint").alias("active_customers"))
        .orderBy("month")
    )


def approx_monthly_active_customers(t: ShopTables, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct customers placing a Completed order, per month."""
    return (
        _active_orders(t)
        .groupBy("month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"))
        .orderBy("month")
    )


def approx_order_value_quantiles(t: ShopTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile Completed order value per month.

    An order counts when it is Completed, has a strict ISO date and at least one
    line; its value sums every line (NULL prices add nothing). Quantiles come
    from Spark's mergeable percentile sketch with rank error ``1 / accuracy``.
    """
    day = iso_date("order_date")
    orders = (
        _completed(t.shop_orders)
        .where(day.isNotNull())
        .select("order_id", month_label(day).alias("month"))
    )
    values = t.order_items.groupBy("order_id").agg(
        F.coalesce(F.sum(amount()), F.lit(0)).alias("order_value")
    )
    quantiles = F.percentile_approx("order_value", [0.5, 0.9], accuracy)
    return (
        values.join(orders, "order_id")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("order_count"), quantiles.alias("q"))
        .select(
            "month",
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("q")[0].cast("double").alias("median_order_value"),
            F.col("q")[1].cast("double").alias("p90_order_value"),
        )
        .orderBy("month")
    )


def customer_order_summary(t: ShopTables) -> DataFrame:
    """Per customer id: first and last Completed order day, orders, order days and revenue.

    Counted orders are Completed with a non-NULL ``customer_id``; unknown
    accounts count and are marked by ``known_account``. Revenue sums the counted
    orders' lines with quantity above 0, rounded to two places (0.00 without any).
    """
    day = iso_date("order_date")
    orders = (
        _completed(t.shop_orders)
        .where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", day.alias("day"))
    )
    revenue = (
        t.order_items.where(F.col("quantity") > 0)
        .groupBy("order_id")
        .agg(F.sum(amount()).alias("revenue"))
    )
    # Summed per (customer, day) first: one row per order day (NULL days form one
    # row), so counting the non-NULL days counts the distinct order days.
    per_day = (
        orders.join(revenue, "order_id", "left")
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.min("day").alias("first_order_date"),
        F.max("day").alias("last_order_date"),
        F.sum("orders").cast("bigint").alias("completed_orders"),
        F.count("day").cast("bigint").alias("order_days"),
        F.sum("revenue").alias("revenue"),
    )
    known = t.customers.select("customer_id", F.lit(True).alias("_known"))
    return (
        per_customer.join(known, "customer_id", "left")
        .select(
            "customer_id",
            "first_order_date",
            "last_order_date",
            "completed_orders",
            "order_days",
            F.coalesce(round_money(F.col("revenue")), F.lit(0).cast("decimal(38,2)")).alias(
                "completed_revenue"
            ),
            F.coalesce(F.col("_known"), F.lit(False)).alias("known_account"),
        )
    )


def repeat_purchase_share(t: ShopTables, min_days: int = 2) -> DataFrame:
    """Per signup cohort: accounts that bought on at least ``min_days`` distinct days, and their share.

    Completed orders of existing accounts with a strict ISO date count; days are
    deduplicated per account before the join, so a hot account contributes one
    row per distinct day. ``repeat_pct`` is rounded to one place; the cohort size
    counts every account of the cohort.
    """
    cohorts = _cohorts(t)
    day = iso_date("order_date")
    days = (
        _completed(t.shop_orders)
        .where(F.col("customer_id").isNotNull() & day.isNotNull())
        .select("customer_id", day.alias("day"))
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= min_days)
    )
    repeat = days.join(cohorts, "customer_id").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("repeat_customers")
    )
    # Both sides hold one row per signup month: bounded by the calendar.
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        sizes.join(F.broadcast(repeat), "cohort_month", "left")
        .select(
            "cohort_month",
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            F.coalesce(F.col("repeat_customers"), F.lit(0)).cast("bigint").alias("repeat_customers"),
            rounded_ratio(F.coalesce(F.col("repeat_customers"), F.lit(0)), F.col("cohort_size"), 1, factor=100, scale=0).alias(
                "repeat_pct"
            ),
        )
        .orderBy("cohort_month")
    )
