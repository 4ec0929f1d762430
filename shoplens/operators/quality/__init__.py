"""Data-quality checks over the raw shop tables.

Each check is a generic function over any DataFrame (the column names are
parameters); the shop's suite supplies the columns, check names and severities.
A check that reports a count is an ungrouped aggregate, so it returns its row
even when the count is 0. Checks that read one table compute all of their
counts in a single aggregation over it, so each table is scanned once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import fold_key, iso_date, month_label, rounded_ratio
from shoplens.sources.tables import ShopTables

# Severity of each check in the shop's suite.
SEVERITY = {
    "DQ1_DUPLICATE_CUSTOMER": "HIGH",
    "DQ2_MISSING_EMAIL": "MEDIUM",
    "DQ2_MISSING_CITY": "LOW",
    "DQ3_INCONSISTENT_CITY": "MEDIUM",
    "DQ3_INCONSISTENT_CATEGORY": "MEDIUM",
    "DQ4_ORPHANED_ORDER_CUSTOMER": "CRITICAL",
    "DQ4_ORPHANED_ORDERITEM_PRODUCT": "CRITICAL",
    "DQ5_NEGATIVE_PRICE": "HIGH",
    "DQ5_NULL_PRICE": "MEDIUM",
    "DQ5_NEGATIVE_QUANTITY": "HIGH",
    "DQ6_PRICE_MISMATCH": "MEDIUM",
    "DQ7_FUTURE_DATED_ORDER": "HIGH",
}

# The four order status labels the shop writes.
STATUS_LABELS = ["Completed", "Cancelled", "Refunded", "Pending"]

# Ids are grouped into ranges of this many values before a group's id list is
# built, so a hot group is assembled from bounded, already-sorted pieces.
ID_RANGE = 1 << 20


def _tag(check: str) -> list[Column]:
    return [F.lit(check).alias("check_name"), F.lit(SEVERITY[check]).alias("severity")]


def utc_today() -> _dt.date:
    """Today's date in UTC, the default reference day of the date checks."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def _as_of(as_of: str | _dt.date | None) -> Column:
    day = utc_today() if as_of is None else as_of
    return F.lit(str(day)).cast("date")


def grouped_id_lists(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    *,
    count_col: str,
    ids_col: str,
    min_count: int = 2,
) -> DataFrame:
    """Groups of ``keys`` with at least ``min_count`` rows and their ids, ascending, comma-joined.

    Each group is first cut into ranges of ``ID_RANGE``
    ids; every piece is sorted and joined on its own (bounded work per task) and
    the pieces are then concatenated in range order. The result lists every id,
    however large the group.
    """
    names = list(keys)
    base = df.select(*[F.col(f"`{k}`") for k in names], F.col(id_col).alias("_id"))
    pieces = base.groupBy(*names, F.expr(f"_id div {ID_RANGE}").alias("_range")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.sort_array(F.collect_list("_id")), ",").alias("_ids"),
    )
    grouped = pieces.groupBy(*names).agg(
        F.sum("_n").cast("bigint").alias(count_col),
        F.sort_array(F.collect_list(F.struct("_range", "_ids"))).alias("_pieces"),
    )
    return grouped.where(F.col(count_col) >= min_count).select(
        *names,
        count_col,
        F.array_join(F.transform("_pieces", lambda p: p["_ids"]), ",").alias(ids_col),
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Accounts sharing a normalised name and the exact same e-mail: likely re-registrations.

    ``name_key`` is the name lower-cased with leading and trailing spaces removed
    (tabs stay); the e-mail is compared as stored and NULL e-mails are skipped.
    ``affected_ids`` lists every account of the group in ascending order.
    """
    keyed = customers.where(F.col("email").isNotNull()).select(
        fold_key("full_name").alias("name_key"), "email", "customer_id"
    )
    groups = grouped_id_lists(
        keyed, ["name_key", "email"], "customer_id", count_col="duplicate_count", ids_col="affected_ids"
    )
    return groups.select(
        *_tag("DQ1_DUPLICATE_CUSTOMER"), "name_key", "email", "duplicate_count", "affected_ids"
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name, null_rows, total_rows`` from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows), F.col("_total").alias("total_rows")).select(
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def missing_values(customers: DataFrame) -> DataFrame:
    """Count and percentage of accounts missing an e-mail and missing a city (NULL only)."""
    counts = null_counts(customers, ["email", "city"])
    check = F.when(F.col("column_name") == "email", "DQ2_MISSING_EMAIL").otherwise("DQ2_MISSING_CITY")
    severity = F.when(F.col("column_name") == "email", SEVERITY["DQ2_MISSING_EMAIL"]).otherwise(
        SEVERITY["DQ2_MISSING_CITY"]
    )
    return counts.select(
        check.alias("check_name"),
        severity.alias("severity"),
        F.col("null_rows").alias("affected_rows"),
        rounded_ratio(F.col("null_rows"), F.col("total_rows"), 2, factor=100, scale=0).alias("pct_of_table"),
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column of every table (one scan per table)."""
    parts = []
    for name, df in tables.items():
        counts = null_counts(df, df.columns)
        parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "null_rows",
        "total_rows",
        rounded_ratio(F.col("null_rows"), F.col("total_rows"), 2, factor=100, scale=0).alias("pct_null"),
    )


def null_profile_all_columns(t: ShopTables) -> DataFrame:
    """:func:`null_profile` of the four shop tables; date text is checked as stored."""
    return null_profile(dict(t.items()))


def label_variants_of(df: DataFrame, column: str, *, exact_labels: Sequence[str] | None = None) -> DataFrame:
    """Labels of ``column`` spelled several ways that agree after lower-casing and trimming spaces.

    Returns ``normalized_value, raw_variants, variant_count`` (and ``affected_rows``,
    the rows whose label is not one of ``exact_labels``, when those are given).
    Spellings are deduplicated per group before they are collected, so a group's
    list is bounded by its distinct spellings, not its rows.
    """
    raw = F.col(f"`{column}`")
    spellings = (
        df.where(raw.isNotNull())
        .groupBy(fold_key(raw).alias("normalized_value"), raw.alias("raw"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    aggs = [
        F.array_join(F.sort_array(F.collect_list("raw")), ",").alias("raw_variants"),
        F.count(F.lit(1)).cast("bigint").alias("variant_count"),
    ]
    if exact_labels is not None:
        off_label = ~F.col("raw").isin(*exact_labels)
        aggs.append(F.sum(F.when(off_label, F.col("_rows")).otherwise(0)).cast("bigint").alias("affected_rows"))
    return spellings.groupBy("normalized_value").agg(*aggs).where(F.col("variant_count") > 1)


def label_variants(t: ShopTables) -> DataFrame:
    """City and category labels written several ways that agree after trimming and lower-casing."""
    city = label_variants_of(t.customers, "city").select(
        *_tag("DQ3_INCONSISTENT_CITY"), "normalized_value", "raw_variants", "variant_count"
    )
    category = label_variants_of(t.products, "category").select(
        *_tag("DQ3_INCONSISTENT_CATEGORY"), "normalized_value", "raw_variants", "variant_count"
    )
    return city.unionByName(category).orderBy("check_name", "normalized_value")


def status_label_variants(orders: DataFrame) -> DataFrame:
    """Order status labels written several ways, with the orders carrying an off-label spelling."""
    return label_variants_of(orders, "status", exact_labels=STATUS_LABELS).select(
        "normalized_value", "raw_variants", "variant_count", "affected_rows"
    ).orderBy("normalized_value")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or matches no ``parent`` key (an anti-join)."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key))
    return child.join(keys, key, "left_anti")


def orphan_total(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The number of :func:`orphan_rows`, as one row ``affected_rows``.

    Rows are counted per key before they meet the parent, so a hot key is a single row by then.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return orphan_rows(per_key, parent, key).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("affected_rows"))


def orphan_counts(t: ShopTables) -> DataFrame:
    """Orders whose account is missing and order lines whose product is missing (rows, not keys)."""
    orders = orphan_total(t.shop_orders, t.customers, "customer_id")
    items = orphan_total(t.order_items, t.products, "product_id")
    return orders.select(*_tag("DQ4_ORPHANED_ORDER_CUSTOMER"), "affected_rows").unionByName(
        items.select(*_tag("DQ4_ORPHANED_ORDERITEM_PRODUCT"), "affected_rows")
    )


def orphan_item_orders(t: ShopTables) -> DataFrame:
    """Number of order lines whose order is NULL or missing (one row, present when 0)."""
    return orphan_total(t.order_items, t.shop_orders, "order_id")


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows of ``df`` breaking each rule, from one aggregation: ``rule, affected_rows``.

    ``rules`` maps a rule name to a condition that is true on a breaking row
    (NULL counts as passing); every rule gets its row, even with a count of 0.
    """
    names = list(rules)
    counts = df.agg(*[F.count_if(rules[n]).alias(f"_r{i}") for i, n in enumerate(names)])
    rows = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("affected_rows")) for i, n in enumerate(names)]
    )
    return counts.select(F.inline(rows))


def invalid_values(t: ShopTables) -> DataFrame:
    """Negative catalog prices, missing catalog prices and negative line quantities (strict tests)."""
    prices = rule_counts(
        t.products,
        {"DQ5_NEGATIVE_PRICE": F.col("unit_price") < 0, "DQ5_NULL_PRICE": F.col("unit_price").isNull()},
    )
    quantities = rule_counts(t.order_items, {"DQ5_NEGATIVE_QUANTITY": F.col("quantity") < 0})
    severity = F.create_map(*[x for k in ("DQ5_NEGATIVE_PRICE", "DQ5_NULL_PRICE", "DQ5_NEGATIVE_QUANTITY") for x in (F.lit(k), F.lit(SEVERITY[k]))])
    return prices.unionByName(quantities).select(
        F.col("rule").alias("check_name"), severity[F.col("rule")].alias("severity"), "affected_rows"
    )


def price_mismatches(
    items: DataFrame,
    products: DataFrame,
    tolerance: str = "0.01",
    limit: int | None = 20,
) -> DataFrame:
    """Order lines charged a price differing from the catalog price by more than ``tolerance``.

    Lines join their product (unknown products drop); both prices must be
    present and the test is exact in decimals, so a one-cent difference is not a
    mismatch and a negative catalog price is compared as it is. With ``limit``
    the lowest-numbered lines are returned; ``limit=None`` is the full audit.
    """
    catalog = products.select("product_id", F.col("unit_price").alias("current_catalog_price"))
    lines = items.where(F.col("unit_price").isNotNull()).select(
        "order_item_id", "product_id", F.col("unit_price").alias("charged_price")
    )
    diff = F.abs(F.col("charged_price") - F.col("current_catalog_price"))
    found = (
        lines.join(catalog, "product_id")
        .where(F.col("current_catalog_price").isNotNull() & (diff > F.lit(tolerance).cast("decimal(12,2)")))
        .select(
            *_tag("DQ6_PRICE_MISMATCH"),
            "order_item_id",
            "product_id",
            "charged_price",
            "current_catalog_price",
            diff.cast("decimal(13,2)").alias("price_diff"),
        )
    )
    return found.orderBy("order_item_id").limit(limit) if limit is not None else found


def future_dated(df: DataFrame, date_col: str, as_of: str | _dt.date | None = None) -> DataFrame:
    """Rows whose strict ISO ``date_col`` is after ``as_of`` (default: today in UTC), date typed."""
    day = iso_date(date_col)
    return df.where(day > _as_of(as_of)).withColumn(date_col, day)


def future_dated_orders(orders: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Orders whose strict ISO date is after ``as_of`` (default: today in UTC)."""
    return future_dated(orders, "order_date", as_of).select(
        *_tag("DQ7_FUTURE_DATED_ORDER"), "order_id", "order_date"
    )


SCORECARD_ISSUES = [
    "Duplicate customers",
    "Missing emails",
    "Orphaned order->customer",
    "Orphaned item->product",
    "Negative prices",
    "Negative quantities",
    "Future-dated orders",
]


def _issue_rows(df: DataFrame, issues: Mapping[str, str]) -> DataFrame:
    """The one-row aggregate ``df`` as one ``issue, count`` row per named column."""
    rows = F.array(
        *[F.struct(F.lit(issue).alias("issue"), F.col(col).cast("bigint").alias("count")) for issue, col in issues.items()]
    )
    return df.select(F.inline(rows))


def quality_scorecard(t: ShopTables, as_of: str | _dt.date | None = None) -> DataFrame:
    """Seven headline issue counts, each equal to its detailed check.

    ``Duplicate customers`` counts groups, the others rows. Each table is read
    once for its counts: the customer groups (name key and e-mail, NULL e-mails
    grouped apart) give both the duplicate groups and the missing e-mails, and
    orders and lines are counted per account and product before a left join to the
    parent keys (which are unique) tells the orphans.
    """
    as_of_day = _as_of(as_of)
    groups = t.customers.groupBy(fold_key("full_name").alias("name_key"), "email").agg(
        F.count(F.lit(1)).alias("n")
    )
    customers = groups.agg(
        F.count_if(F.col("email").isNotNull() & (F.col("n") > 1)).alias("dup"),
        F.coalesce(F.sum(F.when(F.col("email").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
    )
    unknown = F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("orphans")
    known_customers = t.customers.select("customer_id", F.lit(True).alias("_known"))
    orders = (
        t.shop_orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(iso_date("order_date") > as_of_day).alias("future"))
        .join(known_customers, "customer_id", "left")
        .agg(unknown, F.coalesce(F.sum("future"), F.lit(0)).alias("future"))
    )
    known_products = t.products.select("product_id", F.lit(True).alias("_known"))
    items = (
        t.order_items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quantity") < 0).alias("negative"))
        .join(known_products, "product_id", "left")
        .agg(unknown, F.coalesce(F.sum("negative"), F.lit(0)).alias("negative"))
    )
    products = t.products.agg(F.count_if(F.col("unit_price") < 0).alias("negative"))
    parts = [
        _issue_rows(customers, {"Duplicate customers": "dup", "Missing emails": "missing"}),
        _issue_rows(orders, {"Orphaned order->customer": "orphans", "Future-dated orders": "future"}),
        _issue_rows(items, {"Orphaned item->product": "orphans", "Negative quantities": "negative"}),
        _issue_rows(products, {"Negative prices": "negative"}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    position = F.array_position(F.array(*[F.lit(i) for i in SCORECARD_ISSUES]), F.col("issue"))
    return out.orderBy(position)


def duplicate_order_lines(items: DataFrame) -> DataFrame:
    """Lines of one order repeating product, quantity and charged price, as from a double scan.

    NULL matches only NULL in the same column. A group's id list is assembled
    from id ranges, so even an order with very many repeated lines is never
    sorted in one piece.
    """
    keys = ["order_id", "product_id", "quantity", "unit_price"]
    groups = grouped_id_lists(items, keys, "order_item_id", count_col="line_count", ids_col="affected_ids")
    return groups.select(*keys, "line_count", "affected_ids")


def bad_date_rows(df: DataFrame, table: str, id_col: str, date_col: str) -> DataFrame:
    """Rows whose date text is present but is not a strict ISO day."""
    raw = F.col(date_col)
    return df.where(raw.isNotNull() & iso_date(raw).isNull()).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("row_id"),
        F.lit(date_col).alias("column_name"),
        raw.alias("raw_value"),
    )


def date_parse_quarantine(t: ShopTables) -> DataFrame:
    """Every signup or order date whose text is present but not a valid ISO day."""
    return bad_date_rows(t.customers, "customers", "customer_id", "signup_date").unionByName(
        bad_date_rows(t.shop_orders, "shop_orders", "order_id", "order_date")
    )


def late_arrival_profile(orders: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per order month: orders, orders loaded more than ``lag_days`` after their day, max lag.

    The lag runs from 00:00 UTC of the order day to ``loaded_at``, in exact
    microseconds; orders loaded before their day are never late.
    """
    day = iso_date("order_date")
    micros_per_day = 86_400_000_000
    lagged = orders.where(day.isNotNull()).select(
        month_label(day).alias("order_month"),
        (F.unix_micros("loaded_at") - F.unix_date(day).cast("bigint") * F.lit(micros_per_day)).alias("lag"),
    )
    per_month = lagged.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("lag") > F.lit(lag_days * micros_per_day)).cast("bigint").alias("late_orders"),
        F.max("lag").alias("max_lag"),
    )
    # Whole days rounded down, exactly: subtract the non-negative remainder first.
    floor_days = F.expr(f"(max_lag - pmod(max_lag, {micros_per_day})) div {micros_per_day}")
    return per_month.select(
        "order_month",
        "orders",
        "late_orders",
        rounded_ratio(F.col("late_orders"), F.col("orders"), 2, factor=100, scale=0).alias("pct_late"),
        floor_days.cast("bigint").alias("max_lag_days"),
    ).orderBy("order_month")


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Per order month, orders and their share per status label exactly as stored.

    Off-label spellings (re-cased, padded) and NULL statuses get rows of their
    own, so a drifting status feed shows up month by month. Months are the
    strict ISO order dates; unparsable and NULL dates are left out. ``pct_of_month``
    is the share of the month's orders in percent at two places.
    """
    day = iso_date("order_date")
    counts = (
        orders.where(day.isNotNull())
        .groupBy(month_label(day).alias("order_month"), "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )
    # A month holds one row per distinct status spelling: a small, bounded group.
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return counts.select(
        "order_month",
        "status",
        "orders",
        rounded_ratio(F.col("orders"), month_total, 2, factor=100, scale=0).alias("pct_of_month"),
    ).orderBy("order_month", "status")
