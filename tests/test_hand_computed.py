"""One small made-up shop whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import analytics as A
from shoplens.operators import quality as Q
from shoplens.operators import report as R
from shoplens.operators.accounts import rfm_segments
from shoplens.operators.baskets import product_affinity
from tests.conftest import make_tables

LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    """Four accounts, one of them idle; order 15 has no known account, order 17 no readable day."""
    lines = {
        10: [(1, 2, "10.00"), (3, 1, "5.00")],
        11: [(1, 1, "10.00"), (2, 1, "4.00")],
        12: [(1, 1, "10.00"), (3, 2, "5.00")],
        13: [(3, -1, "5.00")],
        14: [(1, 1, "10.00")],
        15: [(2, 3, "4.00")],
        17: [(3, 1, "5.00")],
    }
    flat = [(order, *line) for order, of_order in lines.items() for line in of_order]
    return make_tables(
        spark,
        customers=[
            (1, "Ann", "a@example.com", "Oslo", "2023-01-10"),
            (2, "Bo", "b@example.com", " oslo", "2023-01-20"),
            (3, "Cy", None, "Bergen", "2023-02-01"),
            (4, "Di", None, "Bergen", "2023-02-05"),
        ],
        products=[(1, "Ball", "Toys", D("10.00")), (2, "Kite", " toys ", D("4.00")), (3, "Atlas", "Books", D("5.00"))],
        shop_orders=[
            (10, 1, "2023-03-01", "Completed", LOADED),
            (11, 1, "2023-03-15", "Completed", LOADED),
            (12, 2, "2023-03-15", "Completed", LOADED),
            (13, 3, "2023-04-02", "Completed", LOADED),
            (14, 3, "2023-04-03", "Pending", LOADED),
            (15, 9, "2023-04-04", "Completed", LOADED),
            (16, 2, "2023-04-05", "completed", LOADED),
            (17, 1, "2023/04/06", "Completed", LOADED),
        ],
        order_items=[(i, order, product, n, D(price)) for i, (order, product, n, price) in enumerate(flat)],
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_product_affinity(shop):
    # Five baskets: 10 and 12 hold products 1 and 3, 11 holds 1 and 2, 15 holds 2, 17 holds 3.
    pairs = {tuple(r)[:5]: [round(x, 6) for x in tuple(r)[5:]] for r in product_affinity(shop).collect()}
    assert pairs == {(1, 2, 1, 3, 2): [0.2, 0.333333, 0.5, 0.833333], (1, 3, 2, 3, 3): [0.4, 0.666667, 0.666667, 1.111111]}


def test_rfm_segments(shop):
    assert rows(rfm_segments(shop, "2023-04-10")) == [
        (1, 26, 2, D("39.00"), 1, 4, 4),
        (2, 26, 1, D("20.00"), 1, 1, 2),
        (3, 8, 1, D("0.00"), 4, 1, 1),
    ]


def test_customer_order_summary(shop):
    march, ides, april = dt.date(2023, 3, 1), dt.date(2023, 3, 15), dt.date(2023, 4, 2)
    assert rows(A.customer_order_summary(shop)) == [
        (1, march, ides, 3, 2, D("44.00"), True),
        (2, ides, ides, 1, 1, D("20.00"), True),
        (3, april, april, 1, 1, D("0.00"), True),
        (9, dt.date(2023, 4, 4), dt.date(2023, 4, 4), 1, 1, D("12.00"), False),
    ]


def test_repeat_purchase_share(shop):
    assert rows(A.repeat_purchase_share(shop)) == [("2023-01", 2, 1, 50.0), ("2023-02", 2, 0, 0.0)]


def test_retention_estimates(shop):
    exact = [("2023-01", 2, 2, 2), ("2023-02", 2, 2, 1)]
    for df in (A.cohort_retention(shop), A.approx_cohort_retention(shop)):
        found = df.select("cohort_month", "month_number", "cohort_size", "active_customers")
        assert rows(found) == exact


def test_order_status_mix(shop):
    assert rows(Q.order_status_mix(shop.shop_orders)) == [
        ("2023-03", "Completed", 3, 100.0),
        ("2023-04", "Completed", 2, 50.0),
        ("2023-04", "Pending", 1, 25.0),
        ("2023-04", "completed", 1, 25.0),
    ]


def test_monthly_category_revenue(shop):
    assert rows(R.monthly_category_revenue(R.sales_fact(shop))) == [
        ("2023-03", "books", D("15.00"), 2),
        ("2023-03", "toys", D("44.00"), 3),
        ("2023-04", "books", D("-5.00"), 1),
    ]


def test_category_month_share(shop):
    assert rows(R.category_month_share(R.sales_fact(shop))) == [
        ("2023-03", "books", D("15.00"), 0.254237),
        ("2023-03", "toys", D("44.00"), 0.745763),
        ("2023-04", "books", D("-5.00"), 1.0),
    ]


def test_city_revenue(shop):
    assert rows(R.city_revenue(R.sales_fact(shop))) == [("bergen", D("-5.00"), 1, 1), ("oslo", D("64.00"), 4, 2)]
