"""Hand-worked micro-tables for the rules each query keeps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplens.operators import analytics as A
from shoplens.operators import quality as Q
from shoplens.operators import report as R
from tests.conftest import make_tables

# Every account, product, order and line below is made up for the tests.
TS = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def cust(cid, name="Ann Lee", email=None, city="Oslo", signup="2023-01-01"):
    return (cid, name, email, city, signup)


def order(oid, cid, day, status="Completed"):
    return (oid, cid, day, status, TS)


def item(iid, oid, pid, qty, price):
    return (iid, oid, pid, qty, None if price is None else D(price))


def prod(pid, category="Toys", price="10.00"):
    return (pid, f"Product {pid}", category, None if price is None else D(price))


def test_growth_skips_missing_months(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1)],
        shop_orders=[order(1, 1, "2023-01-05"), order(2, 1, "2023-03-05")],
        order_items=[item(1, 1, 1, 10, "10.00"), item(2, 2, 1, 15, "10.00")],
    )
    rows = [tuple(r) for r in A.monthly_revenue_growth(t).collect()]
    assert rows == [("2023-01", D("100.00"), None, None), ("2023-03", D("150.00"), D("100.00"), 50.0)]


def test_zero_base_growth_is_null_in_analysis_and_zero_in_report(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1)],
        shop_orders=[order(1, 1, "2023-01-05"), order(2, 1, "2023-02-05")],
        order_items=[item(1, 1, 1, 1, "0.00"), item(2, 2, 1, 1, "10.00")],
    )
    growth = {r["month"]: r["mom_growth_pct"] for r in A.monthly_revenue_growth(t).collect()}
    assert growth == {"2023-01": None, "2023-02": None}
    summary = {r["month"]: r["mom_growth"] for r in R.monthly_summary(R.sales_fact(t)).collect()}
    assert summary == {"2023-01": None, "2023-02": 0.0}


def test_negative_lines_drop_from_revenue_but_net_off_in_spend(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1)],
        shop_orders=[order(1, 1, "2023-07-01")],
        order_items=[item(1, 1, 1, 2, "10.00"), item(2, 1, 1, -1, "10.00")],
    )
    assert A.monthly_revenue_growth(t).collect()[0]["revenue"] == D("20.00")
    spend = A.customer_spend(t).collect()
    assert [(r["customer_id"], r["order_count"], r["total_spent"]) for r in spend] == [(1, 2, D("10.00"))]


def test_unknown_keys_count_per_analysis(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1, "Toys")],
        shop_orders=[order(1, 99, "2023-01-05"), order(2, 1, "2023-01-06")],
        order_items=[item(1, 1, 1, 1, "10.00"), item(2, 2, 77, 1, "5.00")],
    )
    assert A.monthly_revenue_growth(t).collect()[0]["revenue"] == D("15.00")
    top = A.top_customers(t).collect()
    assert [(r["customer_id"], r["lifetime_revenue"]) for r in top] == [(1, D("5.00"))]
    pareto = A.category_pareto(t).collect()
    assert [(r["category"], r["revenue"]) for r in pareto] == [("Toys", D("10.00"))]


def test_top_customers_ties_share_rank_and_limit_cuts(spark):
    customers = [cust(i, f"Name {i}") for i in (1, 2, 3, 4)]
    revenue = {1: "50.00", 2: "50.00", 3: "30.00", 4: "20.00"}
    orders = [order(i, i, "2023-01-05") for i in revenue]
    items = [item(i, i, 1, 1, p) for i, p in revenue.items()]
    t = make_tables(spark, customers=customers, products=[prod(1)], shop_orders=orders, order_items=items)
    rows = [(r["customer_id"], r["revenue_rank"], r["pct_of_total_revenue"]) for r in A.top_customers(t, n=3).collect()]
    assert rows == [(1, 1, 33.33), (2, 1, 33.33), (3, 3, 20.0)]
    ranking = {r["customer_id"]: r["revenue_rank"] for r in A.customer_revenue_ranking(t).collect()}
    assert ranking == {1: 1, 2: 1, 3: 3, 4: 4}


def test_cohort_month_number_ignores_day(spark):
    t = make_tables(
        spark,
        customers=[cust(1, signup="2023-01-31")],
        shop_orders=[
            order(1, 1, "2022-12-31"),
            order(2, 1, "2023-01-02"),
            order(3, 1, "2023-02-01"),
            order(4, 1, "2023-08-01"),
        ],
    )
    rows = [(r["cohort_month"], r["month_number"]) for r in A.cohort_retention(t).collect()]
    assert rows == [("2023-01", 0), ("2023-01", 1)]


def test_retention_rounds_half_away_from_zero(spark):
    customers = [cust(i, signup="2023-03-10") for i in range(1, 17)]
    t = make_tables(spark, customers=customers, shop_orders=[order(1, 1, "2023-03-11")])
    row = A.cohort_retention(t).collect()[0]
    assert (row["active_customers"], row["cohort_size"], row["retention_pct"]) == (1, 16, 6.3)


def test_pareto_ties_accumulate_one_row_at_a_time(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1, "A"), prod(2, "B")],
        shop_orders=[order(1, 1, "2023-01-05")],
        order_items=[item(1, 1, 1, 5, "10.00"), item(2, 1, 2, 5, "10.00")],
    )
    rows = [(r["category"], r["running_total"], r["running_pct_of_total"]) for r in A.category_pareto(t).collect()]
    assert rows == [("A", D("50.00"), 50.0), ("B", D("100.00"), 100.0)]


def test_purchase_intervals_collapse_same_day(spark):
    days = ["2024-01-01", "2024-01-01", "2024-01-03", "2024-01-06", "2024-01-11"]
    t = make_tables(spark, shop_orders=[order(i, 7, d) for i, d in enumerate(days)])
    rows = [tuple(r) for r in A.purchase_intervals_all(t).collect()]
    assert rows == [(7, 3.3, 3)]
    t2 = make_tables(spark, shop_orders=[order(i, 7, d) for i, d in enumerate(days[:-1])])
    assert A.purchase_intervals_all(t2).count() == 0


def test_duplicate_customers_fold_name_not_email(spark):
    customers = [
        cust(9, "Ann Lee", "ann@x.org"),
        cust(10, " ANN LEE ", "ann@x.org"),
        cust(11, "Bo Ek", None),
        cust(12, "bo ek", None),
    ]
    t = make_tables(spark, customers=customers)
    rows = [(r["name_key"], r["duplicate_count"], r["affected_ids"]) for r in Q.duplicate_customers(t.customers).collect()]
    assert rows == [("ann lee", 2, "9,10")]


def test_missing_values_on_empty_table(spark):
    t = make_tables(spark)
    rows = {r["check_name"]: (r["affected_rows"], r["pct_of_table"]) for r in Q.missing_values(t.customers).collect()}
    assert rows == {"DQ2_MISSING_EMAIL": (0, None), "DQ2_MISSING_CITY": (0, None)}


def test_label_variants_ignore_null_and_synonyms(spark):
    products = [prod(1, "Toys"), prod(2, "toys"), prod(3, " Toys"), prod(4, "Games"), prod(5, None)]
    t = make_tables(spark, products=products)
    rows = [tuple(r) for r in Q.label_variants(t).collect()]
    assert rows == [("DQ3_INCONSISTENT_CATEGORY", "MEDIUM", "toys", " Toys,Toys,toys", 3)]


def test_orphans_count_rows_and_null_keys(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        shop_orders=[order(1, 1, "2023-01-01"), order(2, 2, "2023-01-01"), order(3, 2, "2023-01-01"), order(4, None, "2023-01-01")],
    )
    rows = {r["check_name"]: r["affected_rows"] for r in Q.orphan_counts(t).collect()}
    assert rows["DQ4_ORPHANED_ORDER_CUSTOMER"] == 3


def test_zero_quantity_and_zero_price(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1, price="0.00")],
        shop_orders=[order(1, 1, "2023-01-01")],
        order_items=[item(1, 1, 1, 0, "0.00")],
    )
    invalid = {r["check_name"]: r["affected_rows"] for r in Q.invalid_values(t).collect()}
    assert invalid == {"DQ5_NEGATIVE_PRICE": 0, "DQ5_NULL_PRICE": 0, "DQ5_NEGATIVE_QUANTITY": 0}
    flags = [tuple(r) for r in R.row_quality_flags(R.sales_fact(t)).collect()]
    assert flags == [(1, "ok", "FLAG")]


def test_price_mismatch_is_exact(spark):
    t = make_tables(
        spark,
        products=[prod(1, price="5000.00")],
        order_items=[item(1, 1, 1, 1, "5000.01"), item(2, 1, 1, 1, "5000.02"), item(3, 1, 1, 1, None)],
    )
    rows = [(r["order_item_id"], r["price_diff"]) for r in Q.price_mismatches(t.order_items, t.products, limit=None).collect()]
    assert rows == [(2, D("0.02"))]


def test_future_dated_is_strict(spark):
    t = make_tables(spark, shop_orders=[order(1, 1, "2026-01-01"), order(2, 1, "2026-01-02"), order(3, 1, "2026/01/05")])
    rows = [r["order_id"] for r in Q.future_dated_orders(t.shop_orders, "2026-01-01").collect()]
    assert rows == [2]


def test_first_surviving_line_gets_the_flag(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1)],
        shop_orders=[order(1, 1, "2023-01-01")],
        order_items=[item(1, 1, 99, 1, "1.00"), item(2, 1, 1, 1, "1.00"), item(3, 1, 1, 1, "1.00")],
    )
    flags = {r["order_item_id"]: r["is_first_line_of_order"] for r in R.first_line_flag(R.sales_fact(t)).collect()}
    assert flags == {2: 1, 3: 0}


def test_cancelled_only_month_and_category_show_zeros(spark):
    t = make_tables(
        spark,
        customers=[cust(1)],
        products=[prod(1, "Toys"), prod(2, "Games")],
        shop_orders=[order(1, 1, "2023-01-01"), order(2, 1, "2023-02-01", "Cancelled")],
        order_items=[item(1, 1, 1, 1, "10.00"), item(2, 2, 2, 1, "5.00")],
    )
    months = {r["month"]: (r["completed_revenue"], r["order_count"], r["avg_order_value"]) for r in R.monthly_summary(R.sales_fact(t)).collect()}
    assert months == {"2023-01": (D("10.00"), 1, D("10.00")), "2023-02": (D("0.00"), 0, D("0.00"))}
    cats = [(r["category"], r["revenue"], r["revenue_share"]) for r in R.category_summary(R.sales_fact(t)).collect()]
    assert cats == [("games", D("0.00"), 0.0), ("toys", D("10.00"), 1.0), ("TOTAL", D("10.00"), None)]


def test_category_summary_empty_fact_is_empty(spark):
    t = make_tables(spark)
    assert R.category_summary(R.sales_fact(t)).count() == 0
    assert [tuple(r) for r in R.flag_summary(R.row_quality_flags(R.sales_fact(t))).collect()] == [(0, 0)]


def test_late_arrival_lag_from_midnight_utc(spark):
    rows = [
        (1, 1, "2024-03-01", "Completed", dt.datetime(2024, 3, 31, 0, 0, 1, tzinfo=dt.timezone.utc)),
        (2, 1, "2024-03-01", "Completed", dt.datetime(2024, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)),
        (3, 1, "2031-01-01", "Completed", dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)),
    ]
    t = make_tables(spark, shop_orders=rows)
    got = {r["order_month"]: (r["orders"], r["late_orders"], r["pct_late"], r["max_lag_days"]) for r in Q.late_arrival_profile(t.shop_orders).collect()}
    assert got["2024-03"] == (2, 1, 50.0, 30)
    assert got["2031-01"][1] == 0 and got["2031-01"][3] < 0
