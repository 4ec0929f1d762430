"""Laws that tie the queries together, checked on the shop tables and on random inputs."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import analytics as A
from shoplens.operators import identity as I
from shoplens.operators import quality as Q
from shoplens.operators import report as R
from shoplens.plans.ordering import global_rank, running_sum
from shoplens.sources.tables import read_shop_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_shop_tables(spark, os.path.join(data_root, "sf0.01"))


def test_top_customers_is_prefix_of_ranking(tables):
    top = [tuple(r) for r in A.top_customers(tables).collect()]
    ranking = sorted((tuple(r) for r in A.customer_revenue_ranking(tables).collect()), key=lambda r: (r[3], r[0]))
    assert top == ranking[:10]


def test_purchase_intervals_is_prefix_of_all(tables):
    top = [tuple(r) for r in A.purchase_intervals(tables).collect()]
    rest = sorted((tuple(r) for r in A.purchase_intervals_all(tables).collect()), key=lambda r: (r[1], r[0]))
    assert top == rest[:15]


def test_pareto_ends_at_one_hundred_and_never_falls(tables):
    rows = A.category_pareto(tables).collect()
    totals = [r["running_total"] for r in rows]
    assert totals == sorted(totals)
    assert rows[-1]["running_pct_of_total"] == 100.0


def test_retention_within_bounds(tables):
    assert A.cohort_retention(tables).where((F.col("retention_pct") < 0) | (F.col("retention_pct") > 100)).count() == 0


def test_flags_sum_to_distinct_orders(tables):
    fact = R.sales_fact(tables)
    flags = R.first_line_flag(fact)
    total = flags.agg(F.sum("is_first_line_of_order")).first()[0]
    assert total == fact.select("order_id").distinct().count()
    assert flags.groupBy("order_id").agg(F.sum("is_first_line_of_order").alias("s")).where("s != 1").count() == 0


def test_scorecard_agrees_with_detailed_checks(tables):
    card = {r["issue"]: r["count"] for r in Q.quality_scorecard(tables, "2026-01-01").collect()}
    orphans = {r["check_name"]: r["affected_rows"] for r in Q.orphan_counts(tables).collect()}
    invalid = {r["check_name"]: r["affected_rows"] for r in Q.invalid_values(tables).collect()}
    missing = {r["check_name"]: r["affected_rows"] for r in Q.missing_values(tables.customers).collect()}
    assert card["Duplicate customers"] == Q.duplicate_customers(tables.customers).count()
    assert card["Missing emails"] == missing["DQ2_MISSING_EMAIL"]
    assert card["Orphaned order->customer"] == orphans["DQ4_ORPHANED_ORDER_CUSTOMER"]
    assert card["Orphaned item->product"] == orphans["DQ4_ORPHANED_ORDERITEM_PRODUCT"]
    assert card["Negative prices"] == invalid["DQ5_NEGATIVE_PRICE"]
    assert card["Negative quantities"] == invalid["DQ5_NEGATIVE_QUANTITY"]
    assert card["Future-dated orders"] == Q.future_dated_orders(tables.shop_orders, "2026-01-01").count()


def test_duplicate_groups_nest_in_loose_groups_and_clusters(tables):
    strict = [r["affected_ids"].split(",") for r in Q.duplicate_customers(tables.customers).collect()]
    loose = [set(r["affected_ids"].split(",")) for r in I.loose_duplicate_customers(tables.customers).collect()]
    cluster_of = {str(r["customer_id"]): r["cluster_id"] for r in I.customer_identity_clusters(tables.customers).collect()}
    for ids in strict:
        assert any(set(ids) <= group for group in loose)
        assert len({cluster_of[i] for i in ids}) == 1
        assert len(ids) == len(set(ids))


def test_duplicate_count_matches_ids(tables):
    for r in Q.duplicate_customers(tables.customers).collect():
        assert r["duplicate_count"] == len(r["affected_ids"].split(","))
    for r in Q.duplicate_order_lines(tables.order_items).collect():
        assert r["line_count"] == len(r["affected_ids"].split(","))


def test_price_audit_law(tables):
    audit = Q.price_mismatches(tables.order_items, tables.products, limit=None)
    assert audit.where(F.col("price_diff") <= D("0.01")).count() == 0
    sample = [r["order_item_id"] for r in Q.price_mismatches(tables.order_items, tables.products).collect()]
    assert sample == sorted(r["order_item_id"] for r in audit.collect())[:20]


def test_approximations_within_tolerance(tables):
    exact = {r["month"]: r["active_customers"] for r in A.monthly_active_customers(tables).collect()}
    approx = {r["month"]: r["active_customers"] for r in A.approx_monthly_active_customers(tables).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
    cells = {(r[0], r[1]): r for r in A.cohort_retention(tables).collect()}
    estimated = {(r[0], r[1]): r for r in A.approx_cohort_retention(tables).collect()}
    assert cells.keys() == estimated.keys()
    for k, row in cells.items():
        est = estimated[k]
        assert est["cohort_size"] == row["cohort_size"]
        assert abs(est["active_customers"] - row["active_customers"]) <= 0.03 * row["active_customers"]


def test_order_value_quantiles_within_rank_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    t = read_shop_tables(spark, path)
    got = {r["month"]: r for r in A.approx_order_value_quantiles(t).collect()}
    from shoplens.functions import amount, iso_date, month_label

    orders = t.shop_orders.where(F.col("status") == "Completed").select(
        "order_id", month_label(iso_date("order_date")).alias("month")
    ).where(F.col("month").isNotNull())
    values = t.order_items.groupBy("order_id").agg(F.coalesce(F.sum(amount()), F.lit(0)).alias("v"))
    per_month = defaultdict(list)
    for r in values.join(orders, "order_id").collect():
        per_month[r["month"]].append(float(r["v"]))

    def quantile(vals, q):
        vals = sorted(vals)
        import math

        return vals[max(0, math.ceil(q * len(vals)) - 1)]

    assert got.keys() == per_month.keys()
    for m, vals in per_month.items():
        assert got[m]["order_count"] == len(vals)
        assert quantile(vals, 0.49) <= got[m]["median_order_value"] <= quantile(vals, 0.51)
        assert quantile(vals, 0.89) <= got[m]["p90_order_value"] <= quantile(vals, 0.91)


@pytest.mark.parametrize("seed,partitions", [(1, 7), (2, 5), (3, None)])
def test_distributed_rank_and_running_sum_match_brute_force(spark, seed, partitions):
    rng = random.Random(seed)
    rows = [(i, rng.choice([None] + [D(rng.randint(0, 30)) for _ in range(20)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, v decimal(12,2)")
    total = sum(v for _, v in rows if v is not None)
    ranked = global_rank(df, [F.col("v").desc_nulls_last()], "rank", total_of="v", partitions=partitions).collect()
    assert {r["total"] for r in ranked} == {total}
    ranked = {r["k"]: r["rank"] for r in ranked}
    for k, v in rows:
        higher = sum(1 for _, w in rows if w is not None and (v is None or w > v))
        assert ranked[k] == higher + 1
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    summed_rows = running_sum(df, order, "v", "s", total_col="t", partitions=partitions).collect()
    assert {r["t"] for r in summed_rows} == {total}
    summed = {r["k"]: r["s"] for r in summed_rows}
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    acc, seen = None, False
    for k, v in ordered:
        if v is not None:
            acc = (acc or D(0)) + v
            seen = True
        assert summed[k] == (acc if seen else None)


def test_queries_run_on_the_odd_tables(spark, data_root):
    path = os.path.join(data_root, "odd")
    for name in ["customer_identity_clusters", "loose_duplicate_customers", "fuzzy_duplicate_customers",
                 "approx_cohort_retention", "approx_monthly_active_customers", "approx_order_value_quantiles"]:
        getattr(jobs, name)(spark, path).collect()


def test_id_lists_join_pieces_in_numeric_order(spark):
    from shoplens.operators.quality import ID_RANGE, grouped_id_lists

    ids = [5, ID_RANGE + 3, 2 * ID_RANGE + 1, 1, -1, -ID_RANGE - 5, 10 * ID_RANGE, ID_RANGE - 1]
    rows = [("hot", i) for i in ids] + [("single", 7), ("pair", 9), ("pair", 3 * ID_RANGE)]
    df = spark.createDataFrame(rows, "k string, id bigint")
    got = {r["k"]: (r["n"], r["ids"]) for r in grouped_id_lists(df, ["k"], "id", count_col="n", ids_col="ids").collect()}
    assert got == {
        "hot": (len(ids), ",".join(str(i) for i in sorted(ids))),
        "pair": (2, f"9,{3 * ID_RANGE}"),
    }
