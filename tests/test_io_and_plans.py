"""Round trips of the sinks, export suites, the clustered layout and properties of the plans."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import analytics as A
from shoplens.operators import identity as I
from shoplens.operators import report as R
from shoplens.operators.baskets import baskets
from shoplens.operators.demand import product_demand_shifts
from shoplens.plans import dealing
from shoplens.plans import exports as X
from shoplens.plans import layout as L
from shoplens.plans.components import connected_components
from shoplens.sources.tables import load_tables, read_shop_tables
from tests.conftest import make_tables

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_tables_types_dates_and_rejects_bad_schemas(spark, data_root, scratch):
    report = {r[0]: (r[1], r[2]) for r in load_tables(spark, os.path.join(data_root, "sf0.001"), scratch).collect()}
    assert report["products"][1] == 0 and report["order_items"][1] == 0
    typed = spark.read.parquet(f"{scratch}/shop_orders.parquet")
    assert dict(typed.dtypes)["order_date"] == "date"
    assert typed.count() == report["shop_orders"][0]
    bad = f"{scratch}/bad"
    spark.range(3).withColumnRenamed("id", "customer_id").write.parquet(f"{bad}/customers.parquet")
    with pytest.raises(ValueError, match="missing column full_name"):
        load_tables(spark, bad, f"{scratch}/out")


def test_exports_write_every_dataset(spark, data_root, scratch):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.001"))
    a = X.analytics_export(t, f"{scratch}/a").collect()
    assert [r["name"] for r in a] == [f"analytics_0{i}" for i in range(1, 6)] and all(r["status"] == "ok" for r in a)
    q = X.quality_export(t, f"{scratch}/q", "2026-01-01").collect()
    assert len(q) == 8 and all(r["status"] == "ok" for r in q)
    m = X.management_report_export(t, f"{scratch}/m").collect()
    assert [r["name"] for r in m] == ["raw_data", "monthly_summary", "category_summary", "data_quality_flags", "flag_summary"]
    assert all(r["status"] == "ok" for r in m)


def test_clustered_layout_answers_spend_without_shuffling_the_join(spark, data_root, scratch):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    orders, items = L.write_clustered(t, scratch, buckets=8)
    got = L.clustered_spend(spark, orders, items)
    expected = A.customer_spend(t)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert "PartitionFilters: [isnotnull(order_month" in plan_text(got)
    # With broadcasts off, the join must still find both sides dealt by order_id.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(L.clustered_spend(spark, orders, items))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(customer_id" in plan
    assert "Exchange hashpartitioning(order_id" not in plan


def test_lines_stay_in_place_when_orders_have_fewer_buckets(spark, data_root, scratch):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    assert L.bucket_count(10**12) == 65_536 and L.order_bucket_count(t.shop_orders, 64, orders_per_file=50) == 16
    assert all(lines / L.bucket_count(lines) <= 4_000_000 for lines in (10**8, 10**9, 10**11))  # what one task sorts
    names = L.write_clustered(t, scratch, buckets=16, order_buckets=4)
    assert L.write_clustered(t, scratch, buckets=16, order_buckets=4) == names
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = L.clustered_spend(spark, *names)
        lines = plan_text(got.select("customer_id")).split("Exchange hashpartitioning(order_id")
        assert len(lines) == 2 and "order_month" in lines[1].split("FileScan", 1)[1].split("\n", 1)[0]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, A.customer_spend(t).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_filters_reach_the_parquet_scan(spark, data_root):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    plan = A.customer_spend(t)._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "EqualTo(status,Completed)" in scan and "GreaterThanOrEqual(order_da" in scan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:string,status:string>" in scan


@pytest.mark.parametrize("name", ["monthly_revenue_growth", "sales_fact", "customer_identity_clusters", "quality_scorecard"])
def test_no_python_in_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_ranking_plan_has_no_single_partition_window(spark, data_root):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    df = A.customer_revenue_ranking(t)
    df.collect()
    text = plan_text(df)
    for line in text.splitlines():
        if "Window [" in line and "rank(" in line:
            assert "_range_part" in line


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_clusters_match_union_find(spark, data_root):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    rows = t.customers.collect()

    def strip(s):
        return None if s is None else s.lower().strip()

    pairs = []
    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            same_email = a["email"] is not None and b["email"] is not None and strip(a["email"]) == strip(b["email"])
            same_name = (
                a["signup_date"] is not None
                and a["signup_date"] == b["signup_date"]
                and strip(a["full_name"]) == strip(b["full_name"])
            )
            if same_email or same_name:
                pairs.append((a["customer_id"], b["customer_id"]))
    comp = _components(pairs, [r["customer_id"] for r in rows])
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {n: (c, sizes[c]) for n, c in comp.items() if sizes[c] > 1}
    got = {r[0]: (r[1], r[2]) for r in I.customer_identity_clusters(t.customers).collect()}
    assert got == expected


def test_chained_links_form_one_cluster(spark):
    # Made-up accounts: 1-2 share an e-mail, 2-3 a name and signup day, 3-4 an e-mail.
    t = make_tables(
        spark,
        customers=[
            (1, "Ann", "a@x.org", None, "2023-01-01"),
            (2, "Bea", " A@X.org", None, "2023-02-02"),
            (3, "bea\t", "c@x.org", None, "2023-02-02"),
            (4, "Cy", "c@x.org ", None, None),
            (5, "Dee", None, None, None),
        ],
    )
    got = {r[0]: (r[1], r[2]) for r in I.customer_identity_clusters(t.customers).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_variants_of_values_are_never_broadcast(spark):
    # A few values have many variants, which no size estimate tells.
    pairs = I.similar_values(spark.createDataFrame([("anna",), ("hanna",), ("otto",)], "value string"))
    assert [tuple(r) for r in pairs.collect()] == [("anna", "hanna", 1)]
    assert "BroadcastExchange" not in plan_text(pairs)


def test_fuzzy_pairs_match_brute_force(spark, data_root):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.001"))
    got = {(r["match_kind"], r["value_a"], r["value_b"]) for r in I.fuzzy_duplicate_customers(t.customers).collect()}
    values = {
        "name": {r[0] for r in t.customers.select(I.loose_name_key("full_name")).collect() if r[0]},
        "email": {r[0] for r in t.customers.select(I.email_key()).collect() if r[0]},
    }

    def agree(a, b):
        """Equal but for at most one letter left out of each, told from the common start and end."""
        if abs(len(a) - len(b)) > 1:
            return False
        start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        end = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
        a, b = a[start : max(start, len(a) - end)], b[start : max(start, len(b) - end)]
        return len(a) <= 1 and len(b) <= 1 or a[1:] == b[:-1] or a[:-1] == b[1:]

    expected = {
        (kind, a, b) for kind, vals in values.items() for a in vals for b in vals if a < b and agree(a, b)
    }
    assert got == expected


def test_long_chain_converges_in_few_rounds(spark):
    # Made-up accounts linked in a chain: 2k and 2k+1 share an e-mail, 2k+1 and 2k+2 a name.
    n = 64
    rows = []
    for j in range(n):
        name = "solo" if j == 0 else f"name {(j - 1) // 2}"
        rows.append((1000 + j, name, f"m{j // 2}@x.org", None, "2023-01-01"))
    t = make_tables(spark, customers=rows)
    labels = connected_components(I.account_links(t.customers), max_rounds=12)
    got = {r["node"]: r["component"] for r in labels.collect()}
    assert got == {1000 + j: 1000 for j in range(n)}


def test_unsettled_components_fail_instead_of_returning_partial_labels(spark):
    # Made-up accounts forming a chain too long for one round.
    rows = [(1000 + j, f"name {(j - 1) // 2}" if j else "solo", f"m{j // 2}@x.org", None, "2023-01-01") for j in range(16)]
    t = make_tables(spark, customers=rows)
    with pytest.raises(RuntimeError, match="did not settle"):
        connected_components(I.account_links(t.customers), max_rounds=1)


def test_load_tables_rejects_a_mistyped_column(spark, scratch):
    bad = f"{scratch}/mistyped"
    spark.createDataFrame([("7", "Ann", None, None, None)], "customer_id string, full_name string, email string, city string, signup_date string").write.parquet(f"{bad}/customers.parquet")
    with pytest.raises(ValueError, match="column customer_id is string, declared bigint"):
        load_tables(spark, bad, f"{scratch}/out")


def sorted_baskets(t):
    return baskets(t).select("order_id", F.sort_array("products"))


def revenue_cells(t):
    return R.monthly_category_revenue(R.sales_fact(t))


@pytest.mark.parametrize("query", [product_demand_shifts, sorted_baskets, revenue_cells])
def test_large_tables_are_dealt_by_rows(spark, data_root, monkeypatch, query):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.01"))
    expected = sorted(map(tuple, query(t).collect()), key=str)
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    tasks = t.order_items.count() // 500
    dealt = query(t)
    assert sorted(map(tuple, dealt.collect()), key=str) == expected
    assert f", {tasks}), REPARTITION_BY_NUM" in plan_text(dealt)  # by rows, and never merged again
