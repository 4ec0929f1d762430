"""Ready-to-run jobs: each reads the shop tables from a folder and runs one query.

Every function here takes ``(spark, folder)`` where ``folder`` holds one Parquet
dataset per table (``customers.parquet``, ``products.parquet``,
``shop_orders.parquet``, ``order_items.parquet``) and returns the query's
DataFrame; further arguments have defaults. Jobs that write datasets place them in
the folder that ``spark.shoplens.target`` names, or else in a fresh one (see
:mod:`shoplens.sources.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import accounts as C
from shoplens.operators import analytics as A
from shoplens.operators import identity as I
from shoplens.operators import quality as Q
from shoplens.operators import report as R
from shoplens.operators import synth as G
from shoplens.operators import buyers as B
from shoplens.operators import categories, demand, forecast, keys, repair, waiting
from shoplens.operators.baskets import product_affinity as affinity_of
from shoplens.operators.quality.register import defect_register as register_of
from shoplens.operators.reorder import reorder_likelihood as likelihood_of
from shoplens.plans import exports as X
from shoplens.plans import layout as L
from shoplens.plans.restatement import restate_late_orders
from shoplens.sources import writers as W
from shoplens.sources.tables import load_tables, read_shop_tables
from shoplens.sources.workspace import job_dir
from shoplens.streaming import arrivals
from shoplens.streaming import jobs as S

def _t(spark: SparkSession, folder: str):
    return read_shop_tables(spark, folder)


# Business analyses


def monthly_revenue_growth(spark: SparkSession, folder: str, cutoff: str = "2025-12-31") -> DataFrame:
    """Completed revenue per month and the percent change on the previous month present."""
    return A.monthly_revenue_growth(_t(spark, folder), cutoff)


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest completed lifetime revenue, with rank and share."""
    return A.top_customers(_t(spark, folder), n)


def customer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with completed revenue, ranked, with its share of all revenue."""
    return A.customer_revenue_ranking(_t(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each signup-month cohort ordering 0 to 6 months after signing up."""
    return A.cohort_retention(_t(spark, folder))


def approx_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention with estimated distinct active accounts."""
    return A.approx_cohort_retention(_t(spark, folder))


def category_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per raw category label with running total and cumulative share."""
    return A.category_pareto(_t(spark, folder))


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen customers with the shortest mean gap between completed order days."""
    return A.purchase_intervals(_t(spark, folder))


def purchase_intervals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap between completed order days for every customer with three or more gaps."""
    return A.purchase_intervals_all(_t(spark, folder))


def customer_spend(spark: SparkSession, folder: str, start: str = "2023-06-01", end: str = "2023-12-31") -> DataFrame:
    """Completed line count and exact spend per customer for orders in a date range."""
    return A.customer_spend(_t(spark, folder), start, end)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers placing a completed order, per month."""
    return A.monthly_active_customers(_t(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers placing a completed order, per month."""
    return A.approx_monthly_active_customers(_t(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile completed order value per month."""
    return A.approx_order_value_quantiles(_t(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last completed order day, orders, order days and revenue."""
    return A.customer_order_summary(_t(spark, folder))


def repeat_purchase_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per signup cohort: accounts buying on two or more days, and their share."""
    return A.repeat_purchase_share(_t(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together, with support, confidence and lift of every pair."""
    return affinity_of(_t(spark, folder))


def merged_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per real category, its synonyms and misspellings merged."""
    return categories.merged_category_revenue(_t(spark, folder))


def second_order_wait(spark: SparkSession, folder: str, as_of: str = "2024-12-01") -> DataFrame:
    """How long customers take to order again, counting those who still wait on ``as_of``."""
    return waiting.second_order_wait(_t(spark, folder).shop_orders, as_of)


def product_demand_shifts(spark: SparkSession, folder: str, cutoff: str = "2025-12-31") -> DataFrame:
    """Stretches of weeks in which each product's orders kept one level."""
    return demand.product_demand_shifts(_t(spark, folder), cutoff)


def customer_order_forecast(spark: SparkSession, folder: str, cut_day: str = "2024-06-01", horizon: int = 180) -> DataFrame:
    """Each past buyer's expected orders and revenue after the cut day, beside the orders that came."""
    return forecast.customer_order_forecast(_t(spark, folder), cut_day, horizon)


def buyers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each month's buyers, then estimate the distinct buyers of every run of months."""
    target = job_dir(spark, "buyers_any_period") + "/months"
    B.store_month_summaries(_t(spark, folder).shop_orders, target)
    return B.buyers_any_period(spark, target)


# Data-quality checks


def table_keys(spark: SparkSession, folder: str, max_columns: int = 3) -> DataFrame:
    """The smallest sets of columns that identify a row of each table, found from the rows."""
    return keys.table_keys(dict(_t(spark, folder).items()), max_columns)


def table_references(spark: SparkSession, folder: str, least_known: float = 0.9) -> DataFrame:
    """Which columns refer to another table's key, found from the rows and despite orphans."""
    return keys.table_references(dict(_t(spark, folder).items()), least_known)


def shop_table_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables with their mendable defects mended, and list every value changed."""
    return repair.repair_shop_tables(_t(spark, folder), job_dir(spark, "shop_table_repair"))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts sharing a normalised name and the same e-mail."""
    return Q.duplicate_customers(_t(spark, folder).customers)


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of accounts missing an e-mail and a city."""
    return Q.missing_values(_t(spark, folder).customers)


def null_profile_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and share of every column of the four tables."""
    return Q.null_profile_all_columns(_t(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City and category labels written several ways."""
    return Q.label_variants(_t(spark, folder))


def status_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Order status labels written several ways."""
    return Q.status_label_variants(_t(spark, folder).shop_orders)


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of missing accounts and lines of missing products."""
    return Q.orphan_counts(_t(spark, folder))


def orphan_item_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose order is missing."""
    return Q.orphan_item_orders(_t(spark, folder))


def invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Negative and missing catalog prices and negative quantities."""
    return Q.invalid_values(_t(spark, folder))


def price_mismatch_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty lowest-numbered lines charged other than the catalog price."""
    t = _t(spark, folder)
    return Q.price_mismatches(t.order_items, t.products, limit=20)


def price_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every line charged other than the catalog price."""
    t = _t(spark, folder)
    return Q.price_mismatches(t.order_items, t.products, limit=None)


def future_dated_orders(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Orders dated after the reference day."""
    return Q.future_dated_orders(_t(spark, folder).shop_orders, as_of)


def quality_scorecard(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Seven headline data-quality counts."""
    return Q.quality_scorecard(_t(spark, folder), as_of)


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one order repeating product, quantity and price."""
    return Q.duplicate_order_lines(_t(spark, folder).order_items)


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month, orders and share per status label as stored."""
    return Q.order_status_mix(_t(spark, folder).shop_orders)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month, orders reaching the warehouse long after their day."""
    return Q.late_arrival_profile(_t(spark, folder).shop_orders)


def date_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unparsable dates to a quarantine table and return what was written."""
    target = job_dir(spark, "date_parse_quarantine") + "/quarantine"
    W.write_observed(Q.date_parse_quarantine(_t(spark, folder)), target)
    return spark.read.parquet(target)


def defect_register(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    """Every row failing a check, as a work list, with the faultless rows written apart."""
    return register_of(_t(spark, folder), job_dir(spark, "defect_register"), as_of)


# Customer identity


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person, with the orders and revenue of all accounts of that person."""
    return C.customer_master(_t(spark, folder), job_dir(spark, "customer_master"))


def rfm_segments(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and spend of every buying account."""
    return C.rfm_segments(_t(spark, folder), as_of)


def reorder_likelihood(spark: SparkSession, folder: str, cut_day: str = "2024-06-01", horizon: int = 90) -> DataFrame:
    """The predicted chance that each past buyer orders again soon after the cut day, beside what happened."""
    target = job_dir(spark, "reorder_likelihood")
    return likelihood_of(_t(spark, folder).shop_orders, target, cut_day, horizon)


def loose_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate-account groups on loosely folded names and e-mails."""
    return I.loose_duplicate_customers(_t(spark, folder).customers)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of one person, as connected components of shared e-mails and name-plus-signup matches."""
    return I.customer_identity_clusters(_t(spark, folder).customers)


def fuzzy_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of similar but unequal names or e-mails."""
    return I.fuzzy_duplicate_customers(_t(spark, folder).customers)


# Management report


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised line fact table of the management report."""
    return R.sales_fact(_t(spark, folder))


def sales_fact_capped(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest 1,500 rows of the line fact table."""
    return R.sales_fact(_t(spark, folder), limit=1500)


def first_line_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The first surviving line of each order in the fact table."""
    return R.first_line_flag(R.sales_fact(_t(spark, folder)))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue, orders, average order value and growth per month of the fact."""
    return R.monthly_summary(R.sales_fact(_t(spark, folder)))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and share per normalised category, with a total row."""
    return R.category_summary(R.sales_fact(_t(spark, folder)))


def row_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact line, flags for a negative quantity and a bad charged price."""
    return R.row_quality_flags(R.sales_fact(_t(spark, folder)))


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of flagged fact lines."""
    return R.flag_summary(R.row_quality_flags(R.sales_fact(_t(spark, folder))))


def capped_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary over the earliest 1,500 fact lines."""
    return R.monthly_summary(R.sales_fact(_t(spark, folder), limit=1500))


def capped_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The category summary over the earliest 1,500 fact lines."""
    return R.category_summary(R.sales_fact(_t(spark, folder), limit=1500))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and orders per month and normalised category."""
    return R.monthly_category_revenue(R.sales_fact(_t(spark, folder)))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue, orders and buying accounts per normalised city."""
    return R.city_revenue(R.sales_fact(_t(spark, folder)))


def category_month_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its month's completed revenue."""
    return R.category_month_share(R.sales_fact(_t(spark, folder)))


# Loading, writing and exporting


def load_retail_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read and type the four tables, write the typed copies, report rows and bad dates."""
    return load_tables(spark, folder, job_dir(spark, "load_retail_tables"))


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four tables to a fresh folder and report rows written."""
    return W.write_tables(_t(spark, folder), job_dir(spark, "write_tables"))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category Pareto result as CSV and read it back as text."""
    result = A.category_pareto(_t(spark, folder))
    path = job_dir(spark, "csv_round_trip") + "/category_pareto"
    W.write_csv(result, path)
    return W.read_csv_text(spark, path, result.columns)


def analytics_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five business analyses as CSV datasets with a manifest."""
    return X.analytics_export(_t(spark, folder), job_dir(spark, "analytics_export"))


def quality_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight quality checks as CSV datasets with a manifest."""
    return X.quality_export(_t(spark, folder), job_dir(spark, "quality_export"))


def management_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact once and write the five report datasets with a manifest."""
    return X.management_report_export(_t(spark, folder), job_dir(spark, "management_report_export"))


def period_review_export(
    spark: SparkSession,
    folder: str,
    start: str = "2024-01-01",
    end: str = "2024-03-31",
    cutoff: str = "2024-03-31",
    n: int = 25,
    as_of: str = "2024-04-01",
) -> DataFrame:
    """Write the main analyses and checks for a period (default: the first quarter of 2024) as CSV datasets."""
    target = job_dir(spark, "period_review_export")
    return X.period_review_export(_t(spark, folder), target, start=start, end=end, cutoff=cutoff, n=n, as_of=as_of)


def late_order_restatement(
    spark: SparkSession, folder: str, previous_run: str = "2024-07-01 00:00:00Z", cutoff: str = "2025-12-31"
) -> DataFrame:
    """Restate published monthly revenue where orders arrived after the previous run."""
    return restate_late_orders(_t(spark, folder), job_dir(spark, "late_order_restatement"), previous_run, cutoff)


def clustered_spend_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clustered layout of orders and lines, then answer the spend query from it."""
    t = _t(spark, folder)
    buckets = L.bucket_count(t.order_items.count())
    order_buckets = L.order_bucket_count(t.shop_orders, buckets)
    orders, items = L.write_clustered(t, job_dir(spark, "clustered_spend_layout"), buckets, order_buckets)
    return L.clustered_spend(spark, orders, items)


# Streams: each job processes every row available now, then returns its result.


def _run(query) -> None:
    query.awaitTermination()


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Keep completed revenue per month current as orders and lines arrive."""
    target = job_dir(spark, "stream_monthly_revenue")
    _run(S.start_monthly_revenue(spark, folder, target))
    return S.monthly_revenue_result(spark, target)


def stream_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Keep completed revenue per category current as orders and lines arrive."""
    target = job_dir(spark, "stream_category_revenue")
    _run(S.start_category_revenue(spark, folder, target))
    return S.category_revenue_result(spark, target, folder)


def stream_future_dated_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert once per arriving order dated after the reference day."""
    target = job_dir(spark, "stream_future_dated_alerts")
    _run(S.start_future_dated_alerts(spark, folder, target))
    return S.future_dated_alerts_result(spark, target)


def stream_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Flag once each arriving order whose account is missing."""
    target = job_dir(spark, "stream_orphan_orders")
    _run(S.start_orphan_orders(spark, folder, target))
    return S.orphan_orders_result(spark, target, folder)


def stream_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split arriving lines into clean and quarantined tables."""
    target = job_dir(spark, "stream_line_quarantine")
    _run(S.start_line_quarantine(spark, folder, target))
    return S.line_quarantine_result(spark, target)


def stream_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the seven quality counts current as all tables arrive."""
    target = job_dir(spark, "stream_quality_scorecard")
    _run(S.start_quality_scorecard(spark, folder, target))
    return S.quality_scorecard_result(spark, target)


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge arriving order rows into a typed orders table by order id."""
    target = job_dir(spark, "incremental_order_load")
    _run(S.start_incremental_order_load(spark, folder, target))
    return S.incremental_order_load_result(spark, target)


def stream_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Report accounts that place several orders in quick succession."""
    target = job_dir(spark, "stream_order_bursts")
    _run(arrivals.start_order_bursts(spark, folder, target))
    return arrivals.order_bursts_result(spark, target)


def stream_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Match order headers and lines as they arrive, and report what stays alone for a day."""
    target = job_dir(spark, "stream_delivery_gaps")
    _run(arrivals.start_delivery_gaps(spark, folder, target))
    return arrivals.delivery_gaps_result(spark, target)


# Synthetic data


def generate_retail_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Generate dirty shop tables in the likeness of the tables in ``folder`` and write them.

    Names, cities, categories, products and prices are drawn from the given tables,
    and their row counts set the scale; the generated tables get the planted defects
    and are written under the shared job folder. Returns the rows written per table.
    """
    t = _t(spark, folder)
    clean = G.generate_retail(
        spark,
        G.vocabulary_of(t),
        customers=t.customers.count(),
        products=t.products.count(),
        orders=t.shop_orders.count(),
    )
    return W.write_tables(G.inject_defects(clean), job_dir(spark, "generate_retail_dataset"))
