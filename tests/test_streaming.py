"""Streams fed in several deliveries, restarted between them, end where the batch queries do."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import analytics as A
from shoplens.operators import quality as Q
from shoplens.operators import report as R
from shoplens.sources.schemas import SHOP_SCHEMAS
from shoplens.sources.tables import read_shop_tables, table_path
from shoplens.streaming import jobs as S

PARTS = 3


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    """The sf0.001 tables cut into three files each, staged for delivery."""
    source = os.path.join(data_root, "sf0.001")
    staging = tempfile.mkdtemp(prefix="shoplens-staging-")
    t = read_shop_tables(spark, source)
    for name, df in t.items():
        df.repartition(PARTS).write.parquet(f"{staging}/{name}")
    return source, staging


def deliver(staging: str, landing: str, part: int, names=tuple(SHOP_SCHEMAS)) -> None:
    """Copy the ``part``-th file of each table into the landing folder."""
    for name in names:
        files = sorted(glob.glob(f"{staging}/{name}/part-*.parquet"))
        dest = table_path(landing, name)
        os.makedirs(dest, exist_ok=True)
        if part < len(files):
            shutil.copy(files[part], f"{dest}/delivery-{part}.parquet")


def run_in_deliveries(start, staging, target, names=tuple(SHOP_SCHEMAS), **kwargs):
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    for part in range(PARTS):
        deliver(staging, landing, part, names)
        start(landing, target, **kwargs).awaitTermination()
    # A restart with nothing new must not change anything.
    start(landing, target, **kwargs).awaitTermination()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_monthly_revenue_stream(spark, deliveries, scratch):
    source, staging = deliveries
    run_in_deliveries(lambda f, t: S.start_monthly_revenue(spark, f, t), staging, scratch, ("shop_orders", "order_items"))
    expected = A.monthly_revenue_growth(read_shop_tables(spark, source)).select("month", "revenue")
    assert rows(S.monthly_revenue_result(spark, scratch)) == rows(expected)


def test_category_revenue_stream(spark, deliveries, scratch):
    source, staging = deliveries
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    for name in ("customers", "products"):
        shutil.copy(table_path(source, name), table_path(landing, name))
    for part in range(PARTS):
        deliver(staging, landing, part, ("shop_orders", "order_items"))
        S.start_category_revenue(spark, landing, scratch).awaitTermination()
    fact = R.sales_fact(read_shop_tables(spark, source)).where(F.col("status") == "Completed")
    expected = fact.groupBy("category").agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"))
    assert rows(S.category_revenue_result(spark, scratch, landing)) == rows(expected)


def test_future_dated_alerts_once(spark, deliveries, scratch):
    source, staging = deliveries
    run_in_deliveries(lambda f, t: S.start_future_dated_alerts(spark, f, t, "2026-01-01"), staging, scratch, ("shop_orders",))
    got = [r["order_id"] for r in S.future_dated_alerts_result(spark, scratch).collect()]
    expected = [r["order_id"] for r in Q.future_dated_orders(read_shop_tables(spark, source).shop_orders, "2026-01-01").collect()]
    assert sorted(got) == sorted(expected) and len(got) == len(set(got))


def test_orphan_orders_once(spark, deliveries, scratch):
    source, staging = deliveries
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    shutil.copy(table_path(source, "customers"), table_path(landing, "customers"))
    for part in range(PARTS):
        deliver(staging, landing, part, ("shop_orders",))
        S.start_orphan_orders(spark, landing, scratch).awaitTermination()
    got = S.orphan_orders_result(spark, scratch)
    counts = {r["check_name"]: r["affected_rows"] for r in Q.orphan_counts(read_shop_tables(spark, source)).collect()}
    assert got.count() == counts["DQ4_ORPHANED_ORDER_CUSTOMER"] == got.select("order_id").distinct().count()


def test_line_quarantine_splits_every_line_once(spark, deliveries, scratch):
    source, staging = deliveries
    run_in_deliveries(lambda f, t: S.start_line_quarantine(spark, f, t), staging, scratch, ("order_items",))
    items = read_shop_tables(spark, source).order_items
    bad = (F.col("quantity") < 0) | F.col("unit_price").isNull() | (F.col("unit_price") <= 0)
    quarantined = S.line_quarantine_result(spark, scratch)
    clean = S.line_clean_result(spark, scratch)
    assert rows(quarantined.select("order_item_id")) == rows(items.where(bad).select("order_item_id"))
    assert clean.count() + quarantined.count() == items.count()
    assert clean.join(quarantined, "order_item_id").count() == 0


def test_quality_scorecard_stream(spark, deliveries, scratch):
    source, staging = deliveries
    run_in_deliveries(lambda f, t: S.start_quality_scorecard(spark, f, t, "2026-01-01"), staging, scratch)
    expected = Q.quality_scorecard(read_shop_tables(spark, source), "2026-01-01")
    assert rows(S.quality_scorecard_result(spark, scratch)) == rows(expected)


def test_incremental_order_load_keeps_latest_delivery(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    later = base + dt.timedelta(days=1)
    schema = SHOP_SCHEMAS["shop_orders"]
    first = [(1, 10, "2024-01-01", "Pending", base), (2, 20, "2024/01/02", "Completed", base)]
    # Made-up deliveries. Order 1 re-sent with a later load, order 2 re-sent with an earlier one, order 1 delivered again as-is.
    second = [(1, 10, "2024-01-01", "Completed", later), (2, 99, "2024-01-02", "Cancelled", base - dt.timedelta(hours=1))]
    third = [(1, 10, "2024-01-01", "Completed", later), (3, None, None, None, base)]
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    for i, batch in enumerate([first, second, third]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(table_path(landing, "shop_orders"))
        S.start_incremental_order_load(spark, landing, scratch).awaitTermination()
    got = {r["order_id"]: (r["customer_id"], r["order_date"], r["status"]) for r in S.incremental_order_load_result(spark, scratch).collect()}
    assert got == {1: (10, dt.date(2024, 1, 1), "Completed"), 2: (20, None, "Completed"), 3: (None, None, None)}


def test_a_delivery_rewrites_only_the_order_ids_around_it(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    far = 5 * S.STRETCH_IDS
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    batches = [[(1, 1), (far, 1)], [(2, 1)], [(1, 7)], [(far + 1, 1), (-4, 2)]]
    for i, batch in enumerate(batches):
        rows_in = [(order, customer, "2024-01-01", "Pending", base + i * dt.timedelta(hours=1)) for order, customer in batch]
        spark.createDataFrame(rows_in, SHOP_SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(table_path(landing, "shop_orders"))
    # One file a batch, within one run, so that outdated copies can go.
    S.start_incremental_order_load(spark, landing, scratch, files_per_batch=1).awaitTermination()
    got = {r.order_id: r.customer_id for r in S.incremental_order_load_result(spark, scratch).collect()}
    assert got == {1: 7, 2: 1, far: 1, far + 1: 1, -4: 2}
    copies = {tuple(int(part.split("=")[1]) for part in f.split("/")[-2:]) for f in glob.glob(f"{scratch}/rows/batch=*/stretch=*")}
    assert copies == {(0, 5), (1, 0), (2, 0), (3, 5), (3, -1)}


def test_versioned_table_replays_are_idempotent(spark, scratch):
    from shoplens.streaming.tables import VersionedTable

    table = VersionedTable(spark, f"{scratch}/t")
    assert table.latest() is None and table.versions() == []
    table.commit(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    table.commit(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    # A replay of batch 1 writes the same version again from the same input.
    table.commit(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    # A partial attempt of batch 2 without its commit marker is not visible.
    spark.createDataFrame([("a", 99)], "k string, v long").write.parquet(f"{scratch}/t/v={2:012d}")
    assert table.versions() == [0, 1]
    assert [tuple(r) for r in table.latest().collect()] == [("a", 3)]
    assert [tuple(r) for r in table.latest(before=1).collect()] == [("a", 1)]
    table.commit(spark.createDataFrame([("a", 4)], "k string, v long"), 2)
    assert [tuple(r) for r in table.read("k string, v long").collect()] == [("a", 4)]


def test_versioned_table_removes_only_its_own_old_versions(spark, scratch):
    from shoplens.streaming.tables import VersionedTable

    one = spark.createDataFrame([("a", 1)], "k string, v long")
    VersionedTable(spark, f"{scratch}/t").commit(one, 0)  # written by another run
    table = VersionedTable(spark, f"{scratch}/t")
    for version in range(1, 5):
        table.commit(one, version)
    assert table.versions() == [0, 3, 4]


def test_accounts_that_arrive_after_their_orders(spark, deliveries, scratch):
    source, staging = deliveries
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    t = read_shop_tables(spark, source)
    shutil.copy(table_path(source, "products"), table_path(landing, "products"))
    t.customers.where("customer_id % 2 = 0").write.parquet(table_path(landing, "customers"))
    for part in range(PARTS):
        deliver(staging, landing, part, ("shop_orders", "order_items"))
        S.start_orphan_orders(spark, landing, f"{scratch}/orphans").awaitTermination()
        S.start_category_revenue(spark, landing, f"{scratch}/revenue").awaitTermination()
    early = S.orphan_orders_result(spark, f"{scratch}/orphans", landing).count()
    t.customers.where("customer_id % 2 = 1").write.mode("append").parquet(table_path(landing, "customers"))
    orphans = S.orphan_orders_result(spark, f"{scratch}/orphans", landing)
    unknown = t.shop_orders.join(t.customers, "customer_id", "left_anti").select("order_id", "customer_id")
    assert rows(orphans) == rows(unknown) and early > orphans.count()
    fact = R.sales_fact(t).where(F.col("status") == "Completed")
    expected = fact.groupBy("category").agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"))
    assert rows(S.category_revenue_result(spark, f"{scratch}/revenue", landing)) == rows(expected)


def test_totals_log_merges_its_runs(spark, scratch, monkeypatch):
    from shoplens.streaming import tables

    monkeypatch.setattr(tables, "MERGED_RUNS", 2)
    schema = "k string, v bigint"
    log = tables.TotalsLog(spark, f"{scratch}/t", ["k"], schema)
    assert log.read().collect() == []
    expected = {}
    for batch in range(9):
        if batch == 6:  # a restart, and the last batch once more
            log = tables.TotalsLog(spark, f"{scratch}/t", ["k"], schema)
            log.add(spark.createDataFrame([("odd", 5), ("5", 5)], schema), 5)
        changed = {"even" if batch % 2 == 0 else "odd": batch, str(batch): batch}
        expected |= changed
        log.add(spark.createDataFrame(list(changed.items()), schema), batch)
        assert dict(log.read().collect()) == expected
    assert log.runs() == [(3, 7), (0, 8)]
    # An attempt at a batch that never ended is not seen.
    spark.createDataFrame([("even", 99)], schema).write.parquet(f"{scratch}/t/level=0/batch=9")
    assert dict(log.read().collect()) == expected
    # What merges replaced is gone, but for the runs of the first object and the last merge's.
    assert not glob.glob(f"{scratch}/t/level=0/batch=6")


def test_revenue_streams_in_many_small_batches(spark, deliveries, scratch, monkeypatch):
    from shoplens.streaming import tables

    monkeypatch.setattr(tables, "MERGED_RUNS", 2)
    source, _ = deliveries
    landing = tempfile.mkdtemp(prefix="shoplens-landing-")
    t = read_shop_tables(spark, source)
    for name, df in t.items():
        df.repartition(5).write.parquet(table_path(landing, name))
    S.start_monthly_revenue(spark, landing, f"{scratch}/months", files_per_batch=1).awaitTermination()
    S.start_category_revenue(spark, landing, f"{scratch}/categories", files_per_batch=1).awaitTermination()
    assert glob.glob(f"{scratch}/months/totals/level=2/*") and glob.glob(f"{scratch}/categories/totals/level=2/*")
    assert rows(S.monthly_revenue_result(spark, f"{scratch}/months")) == rows(A.monthly_revenue_growth(t).select("month", "revenue"))
    fact = R.sales_fact(t).where(F.col("status") == "Completed")
    expected = fact.groupBy("category").agg(F.sum("line_total").cast("decimal(38,2)").alias("revenue"))
    assert rows(S.category_revenue_result(spark, f"{scratch}/categories", landing)) == rows(expected)


def test_revenue_streams_keep_no_state_in_memory(spark, deliveries, scratch):
    source, _ = deliveries
    for name, start in {"months": S.start_monthly_revenue, "categories": S.start_category_revenue}.items():
        query = start(spark, source, f"{scratch}/{name}")
        query.awaitTermination()
        assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
