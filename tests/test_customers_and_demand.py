"""Reorder waits, demand levels, forecasts, buyers of any period, merged labels and table repair on small or given tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.buyers import buyers_any_period, store_month_summaries
from shoplens.operators.categories import merged_category_revenue, similar_labels, word_profiles
from shoplens.operators.demand import CUT_PENALTY, LEAST_WEEKS, level_stretches, product_demand_shifts
from shoplens.operators.forecast import customer_order_forecast, fit_rates
from shoplens.operators.keys import table_keys, table_references, unique_column_sets
from shoplens.operators.repair import repair_shop_tables
from shoplens.operators.waiting import second_order_wait
from shoplens.sources.tables import read_shop_tables
from tests.conftest import make_tables

LOADED = dt.datetime(2024, 1, 1)


def orders_on(days):
    """Completed orders from pairs of customer and day."""
    return [(i, customer, day, "Completed", LOADED) for i, (customer, day) in enumerate(days)]


def test_waits_follow_a_hand_computed_curve(spark):
    days = [(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-01-04"), (2, "2024-01-01"), (2, "2024-01-06"), (3, "2024-01-03")]
    days += [(4, "2024-01-09"), (5, "2024-01-01"), (5, "2024-01-04"), (5, "2024-01-05"), (None, "2024-01-01"), (6, "2024/01/01"), (3, "2024-01-12")]
    rows = second_order_wait(make_tables(spark, shop_orders=orders_on(days)).shop_orders, "2024-01-10").orderBy("days").collect()
    # Customer 4 is watched for a day and customer 3 for seven.
    assert [tuple(r)[:3] for r in rows] == [(3, 4, 2), (5, 2, 1)]
    assert [r.share_waiting for r in rows] == pytest.approx([0.5, 0.25])
    assert second_order_wait(make_tables(spark).shop_orders).count() == 0


def slow_starts(orders):
    """The best split by trying every one that the rules allow."""
    weeks = len(orders)
    price = CUT_PENALTY * sum(orders) / weeks * math.log(weeks)

    @cache
    def splits(start):
        if start == weeks:
            return [(0.0, ())]
        found = []
        for end in range(start + LEAST_WEEKS, weeks + 1):
            part = orders[start:end]
            own = sum((x - sum(part) / len(part)) ** 2 for x in part)
            found += [(own + cost, (end, *ends)) for cost, ends in splits(end)]
        return found

    if weeks < 2 * LEAST_WEEKS:
        return [0]
    priced = [(cost + price * (len(ends) - 1), len(ends), ends) for cost, ends in splits(0)]
    least = min(priced)[0]
    return [0, *min(p[1:] for p in priced if p[0] <= least + 1e-9)[1][:-1]]


def test_demand_levels_equal_the_best_of_all_splits():
    rng = np.random.default_rng(1)
    for weeks in (1, 7, 8, 12, 17, 18):
        orders = np.concatenate([rng.poisson(rng.integers(0, 9, (6, 1)), (6, weeks // 2)), rng.poisson(rng.integers(0, 30, (6, 1)), (6, weeks - weeks // 2))], axis=1)
        orders[0] = 3
        assert [np.flatnonzero(s).tolist() for s in level_stretches(orders)] == [slow_starts(o.tolist()) for o in orders]


def test_a_planted_shift_is_found_and_flat_demand_is_not_cut(spark):
    start = dt.date(2024, 1, 1)
    sold = [(product, start + dt.timedelta(days=7 * week + 2 + k % 5)) for week in range(20) for product, n in ((1, 2 if week < 12 else 14), (2, 5)) for k in range(n)]
    orders = [(i, 1, str(day), "Completed", LOADED) for i, (_, day) in enumerate(sold)]
    items = [(2 * i + twice, i, product, 1, None) for i, (product, _) in enumerate(sold) for twice in (0, 1)]
    orders += [(900, 1, "2024-05-19", "Completed", LOADED), (901, 1, "2023-12-30", "Completed", LOADED)]
    items += [(5000, 900, 3, 1, None), (5001, 901, 3, 1, None), (5002, 900, 77, 1, None), (5003, 900, 1, -1, None)]
    t = make_tables(spark, products=[(p, "x", "y", None) for p in (1, 2, 3)], shop_orders=orders, order_items=items)
    got = sorted(tuple(r) for r in product_demand_shifts(t).collect())
    # The order of 30 December lies in an incomplete week.
    assert got == [(1, start, 12, 2.0), (1, dt.date(2024, 3, 25), 8, 14.0), (2, start, 20, 5.0), (3, start, 20, 0.05)]
    assert product_demand_shifts(make_tables(spark)).count() == 0


def test_rates_are_recovered_from_drawn_buyers():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.gamma(1.5, 1 / 0.4, 200_000))
    shape, scale = fit_rates({int(x): int(n) for x, n in zip(*np.unique(counts[counts > 0], return_counts=True), strict=True)})
    assert shape == pytest.approx(1.5, rel=0.05) and scale == pytest.approx(0.4, rel=0.05)


def test_the_forecast_beats_the_mean_and_ignores_later_orders(spark, data_root):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    rows = {r.customer_id: r for r in customer_order_forecast(t).collect()}
    usual = [r for r in rows.values() if r.past_orders <= 100]
    mean = sum(r.actual_orders for r in usual) / len(usual)

    def miss(actual, expected):
        return actual * math.log(actual / expected) - actual + expected if actual else expected

    assert sum(miss(r.actual_orders, r.expected_orders) for r in usual) < 0.75 * sum(miss(r.actual_orders, mean) for r in usual)
    assert sum(r.expected_orders for r in rows.values()) == pytest.approx(sum(r.actual_orders for r in rows.values()), rel=0.15)
    earlier = customer_order_forecast(t.replace(shop_orders=t.shop_orders.where("order_date < '2024-06-01'"))).collect()
    assert len(earlier) == len(rows) and not any(r.actual_orders for r in earlier)
    assert all(r.expected_revenue == pytest.approx(rows[r.customer_id].expected_revenue) for r in earlier)
    assert customer_order_forecast(make_tables(spark)).count() == 0
    few = make_tables(spark, shop_orders=orders_on([(1, "2024-05-31"), (2, "2024-07-01")]))
    assert [(r.customer_id, r.expected_orders > 0) for r in customer_order_forecast(few).collect()] == [(1, True)]


def test_buyers_of_any_months_come_from_the_stored_ones(spark, scratch):
    days = [(c, f"2024-0{m}-0{1 + c % 9}") for m in (1, 2, 4) for c in range(m * 100, m * 100 + 250)]
    orders = make_tables(spark, shop_orders=orders_on([*days, *days[:40], (None, "2024-03-01")])).shop_orders
    store_month_summaries(orders.where("order_date < '2024-04-01'"), scratch)
    stored = {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/month=*/*.parquet")}
    store_month_summaries(orders.where("order_date >= '2024-04-01'"), scratch)
    assert all(os.path.getmtime(f) == at for f, at in stored.items()) and len(stored) == 2
    got = {(r.first_month, r.last_month): r.buyers for r in buyers_any_period(spark, scratch).collect()}
    exact = {
        (a, b): len({c for c, day in days if a <= day[:7] <= b}) for a in ("2024-01", "2024-02", "2024-04") for b in ("2024-01", "2024-02", "2024-04") if a <= b
    }
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= max(1, 0.03 * n) for k, n in exact.items())


def test_synonyms_are_merged_and_categories_stay_apart(spark):
    names = {"Clothing": ["Red Shirt", "Blue Shirt", "Wool Hat"], " clothing": ["Wool Scarf"], "Apparel": ["Blue Hat", "Red Shirt"], "Toys": ["Wood Train", "Toy Car"], "Odd": ["!!", None]}
    products = [(i, name, label, None) for i, (label, name) in enumerate((label, n) for label, own in names.items() for n in own)] + [(90, "Red Shirt", None, None)]
    t = make_tables(spark, products=products, shop_orders=orders_on([(1, "2024-01-01")]), order_items=[(1, 0, 0, 2, Decimal(3)), (2, 0, 4, 1, Decimal(4)), (3, 0, 90, -1, Decimal(5))])
    got = sorted((tuple(r) for r in merged_category_revenue(t).collect()), key=str)
    assert [(c, labels, n, float(r)) for c, labels, n, r in got] == [
        ("clothing", "apparel|clothing", 6, 10.0), ("odd", "odd", 2, 0.0), ("toys", "toys", 2, 0.0), (None, None, 1, 0.0),
    ]


def test_similar_labels_equal_all_compared_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(f"l{rng.integers(0, 25)}", " ".join(f"w{int(w)}" for w in rng.zipf(1.5, 3) % 40)) for _ in range(400)]
    profiles = word_profiles(spark.createDataFrame(rows, "label string, product_name string"))
    weights: dict[str, dict[str, float]] = {}
    for r in profiles.collect():
        weights.setdefault(r.label, {})[r.word] = r.weight
    for alike in (0.5, 0.8, 0.95):
        want = {(a, b) for a in weights for b in weights if a < b and sum(w * weights[b].get(k, 0) for k, w in weights[a].items()) >= alike}
        assert {(r.a, r.b) for r in similar_labels(profiles, alike).collect()} == want


def test_keys_are_the_smallest_sets_without_repeats(spark):
    rng = np.random.default_rng(4)
    for _ in range(3):
        values = [tuple(None if v == 0 else int(v) for v in row) for row in rng.integers(0, 6, (30, 4))]
        df = spark.createDataFrame(values, "a int, b int, c int, d int")
        places = {"a": 0, "b": 1, "c": 2, "d": 3}
        sets = [tuple(c for c in "abcd" if mask >> places[c] & 1) for mask in range(1, 16)]
        free = [s for s in sets if len(s) <= 3 and len({tuple(v[places[c]] for c in s) for v in values}) == len(values)]
        assert set(unique_column_sets(df)) == {s for s in free if not any(set(o) < set(s) for o in free)}
    assert unique_column_sets(df.limit(0)) == []


def test_the_shop_tables_keys_and_references_are_found(spark, data_root):
    tables = dict(read_shop_tables(spark, os.path.join(data_root, "sf0.01")).items())
    single = {(r.table_name, r.key_columns) for r in table_keys(tables, 1).collect()}
    assert single == {("customers", "customer_id"), ("products", "product_id"), ("shop_orders", "order_id"), ("order_items", "order_item_id")}
    found = {tuple(r)[:4] for r in table_references(tables).collect()}
    assert found == {
        ("shop_orders", "customer_id", "customers", "customer_id"),
        ("order_items", "order_id", "shop_orders", "order_id"),
        ("order_items", "product_id", "products", "product_id"),
    }


def test_repairing_repaired_tables_changes_nothing(spark, data_root, scratch):
    t = read_shop_tables(spark, os.path.join(data_root, "odd"))
    assert repair_shop_tables(t, f"{scratch}/once").count() > 0
    once = read_shop_tables(spark, f"{scratch}/once")
    assert repair_shop_tables(once, f"{scratch}/twice").count() == 0
    for (name, before), (_, after) in zip(t.items(), once.items(), strict=True):
        assert before.schema == after.schema and before.count() == after.count(), name
        left = after.select(F.xxhash64(after.columns[0]).alias("h")).agg(F.sum(F.col("h").cast("decimal(38,0)"))).first()
        assert left == before.select(F.xxhash64(before.columns[0]).alias("h")).agg(F.sum(F.col("h").cast("decimal(38,0)"))).first()
