"""Export suites: the analyses, the quality checks and the management report as datasets.

Each suite writes every result as its own CSV dataset (header, NULL as an empty
field, quoted fields with doubled quotes, spaces kept, plain decimals) and
returns a manifest recording each outcome; a failing result is recorded and the
rest still run. Every dataset is written with ``mode("overwrite")``, so a rerun
after a stop replaces any partial output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import analytics as A
from shoplens.operators import quality as Q
from shoplens.operators import report as R
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import export_suite, write_observed


def analytics_export(t: ShopTables, target: str) -> DataFrame:
    """Write the five business analyses as ``analytics_01`` .. ``analytics_05``; return the manifest."""
    results = [
        ("analytics_01", "monthly_revenue_growth", lambda: A.monthly_revenue_growth(t)),
        ("analytics_02", "top_customers", lambda: A.top_customers(t)),
        ("analytics_03", "cohort_retention", lambda: A.cohort_retention(t)),
        ("analytics_04", "category_pareto", lambda: A.category_pareto(t)),
        ("analytics_05", "purchase_intervals", lambda: A.purchase_intervals(t)),
    ]
    return export_suite(results, target)


def quality_export(t: ShopTables, target: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Write the eight data-quality checks as ``dq_01`` .. ``dq_08``; return the manifest.

    ``as_of`` (default: today in UTC) is the reference day of the date checks.
    """
    results = [
        ("dq_01", "duplicate_customers", lambda: Q.duplicate_customers(t.customers)),
        ("dq_02", "missing_values", lambda: Q.missing_values(t.customers)),
        ("dq_03", "label_variants", lambda: Q.label_variants(t)),
        ("dq_04", "orphan_counts", lambda: Q.orphan_counts(t)),
        ("dq_05", "invalid_values", lambda: Q.invalid_values(t)),
        ("dq_06", "price_mismatch_sample", lambda: Q.price_mismatches(t.order_items, t.products, limit=20)),
        ("dq_07", "future_dated_orders", lambda: Q.future_dated_orders(t.shop_orders, as_of)),
        ("dq_08", "quality_scorecard", lambda: Q.quality_scorecard(t, as_of)),
    ]
    return export_suite(results, target)


def period_review_export(
    t: ShopTables, target: str, *, start: str, end: str, cutoff: str, n: int, as_of: str | dt.date
) -> DataFrame:
    """Write the main analyses and checks for one period, each to the folder of its name; return the manifest.

    ``start`` and ``end`` bound the spend per customer, ``cutoff`` the monthly revenue, ``n`` is
    the length of the customer list and ``as_of`` the day of the date checks.
    """
    results = {
        "monthly_revenue_growth": lambda: A.monthly_revenue_growth(t, cutoff),
        "top_customers": lambda: A.top_customers(t, n),
        "customer_spend": lambda: A.customer_spend(t, start, end),
        "future_dated_orders": lambda: Q.future_dated_orders(t.shop_orders, as_of),
        "quality_scorecard": lambda: Q.quality_scorecard(t, as_of),
    }
    manifest = export_suite([(name, name, build) for name, build in results.items()], target)
    return manifest.select("name", "rows", "status", "error")


def management_report_export(t: ShopTables, target: str, limit: int | None = None) -> DataFrame:
    """Build the report's fact table once and write the five report datasets from it.

    The fact (with its first-line flag, set after any cap) is written once as a
    Parquet table under ``target``; every dataset is computed from that written
    copy, so the joins run once and later failures never recompute them. The two
    datasets with a row per order line are gzipped: as plain text they would take
    several times the space of the tables. The manifest has ``name, rows, status,
    error`` per dataset.
    """
    fact_path = f"{target.rstrip('/')}/_fact"
    fact_error = None
    try:
        write_observed(R.with_first_line_flag(R.sales_fact(t, limit=limit)), fact_path)
    except Exception as exc:  # every dataset then records the failure
        fact_error = exc
    spark = t.customers.sparkSession

    def fact() -> DataFrame:
        if fact_error is not None:
            raise fact_error
        return spark.read.parquet(fact_path)

    results = [
        ("raw_data", "sales_fact", fact),
        ("monthly_summary", "monthly_summary", lambda: R.monthly_summary(fact())),
        ("category_summary", "category_summary", lambda: R.category_summary(fact())),
        ("data_quality_flags", "row_quality_flags", lambda: R.row_quality_flags(fact())),
        ("flag_summary", "flag_summary", lambda: R.flag_summary(R.row_quality_flags(fact()))),
    ]
    manifest = export_suite(results, target, gzipped=("raw_data", "data_quality_flags"))
    return manifest.select("name", "rows", "status", "error")
