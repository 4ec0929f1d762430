"""Streams that follow arrival times, fed in several deliveries with a restart before each."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.operators.sql_statements import sql_statement
from shoplens.sources.schemas import LINE_ARRIVALS, SHOP_SCHEMAS
from shoplens.sources.tables import read_table
from shoplens.streaming import arrivals
from tests.compare import diff, duckdb_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def fed(spark, start, tables, cuts):
    """Run ``start`` once per stretch between ``cuts`` of arrival times, then long after the last one."""
    landing, target = tempfile.mkdtemp(prefix="shoplens-landing-"), tempfile.mkdtemp(prefix="shoplens-target-")
    bounds = [dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc), *cuts, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)]
    for after, until in zip(bounds, bounds[1:], strict=False):
        for name, df in tables.items():
            df.where((F.col("loaded_at") >= after) & (F.col("loaded_at") < until)).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
        start(spark, landing, target, now=until).awaitTermination()
    start(spark, landing, target, now=bounds[-1]).awaitTermination()
    return target


def test_bursts_do_not_depend_on_deliveries(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    orders = read_table(spark, folder, "shop_orders")
    cuts = [dt.datetime(2023, 9, 5, 11, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)]
    target = fed(spark, arrivals.start_order_bursts, {"shop_orders": orders}, cuts)
    got = [tuple(r) for r in arrivals.order_bursts_result(spark, target).collect()]
    assert not diff(got, duckdb_rows(folder, sql_statement("stream_order_bursts"))[1])


def test_a_run_goes_on_for_exactly_the_gap(spark):
    micro = dt.timedelta(microseconds=1)
    times = {1: [0 * HOUR, 12 * HOUR, 24 * HOUR], 2: [0 * HOUR, 12 * HOUR + micro, 24 * HOUR], 3: [HOUR, HOUR, HOUR, 5 * HOUR], None: [HOUR] * 4}
    rows = [(i, c, None, None, START + t) for i, (c, t) in enumerate((c, t) for c, own in times.items() for t in own)]
    orders = spark.createDataFrame(rows, SHOP_SCHEMAS["shop_orders"])
    target = fed(spark, arrivals.start_order_bursts, {"shop_orders": orders}, [START + 12 * HOUR])
    got = {(r.customer_id, r.orders) for r in arrivals.order_bursts_result(spark, target).collect()}
    assert got == {(1, 3), (3, 4)}


def test_gaps_do_not_depend_on_deliveries(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables = {"shop_orders": read_table(spark, folder, "shop_orders"), "line_arrivals": spark.read.parquet(f"{folder}/line_arrivals.parquet")}
    cuts = [dt.datetime(2023, 9, 5, 11, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)]
    target = fed(spark, arrivals.start_delivery_gaps, tables, cuts)
    gaps = arrivals.delivery_gaps_result(spark, target)
    assert not diff([tuple(r) for r in gaps.collect()], duckdb_rows(folder, sql_statement("stream_delivery_gaps"))[1])
    matched = arrivals.matched_lines_result(spark, target)
    assert matched.count() == matched.distinct().count() == tables["line_arrivals"].count() - gaps.where("missing = 'header'").count()


def test_gaps_need_no_state_in_memory(spark, scratch):
    # Made-up arrivals: order 1 meets one line in time and one too late, order 2 none; line 30 has no order.
    header = [(1, START), (2, START)]
    line = [(10, 1, START + 24 * HOUR), (11, 1, START + 25 * HOUR), (30, None, START)]
    orders = spark.createDataFrame([(i, None, None, None, t) for i, t in header], SHOP_SCHEMAS["shop_orders"])
    orders.write.parquet(f"{scratch}/in/shop_orders.parquet")
    spark.createDataFrame(line, LINE_ARRIVALS).write.parquet(f"{scratch}/in/line_arrivals.parquet")
    query = arrivals.start_delivery_gaps(spark, f"{scratch}/in", f"{scratch}/out")
    query.awaitTermination()
    assert not any(p["stateOperators"] for p in query.recentProgress)
    assert {(r.missing, r.row_id) for r in arrivals.delivery_gaps_result(spark, f"{scratch}/out").collect()} == {("lines", 2), ("header", 11), ("header", 30)}
    assert [r.order_item_id for r in arrivals.matched_lines_result(spark, f"{scratch}/out").collect()] == [10]
    assert spark.read.parquet(f"{scratch}/out/waiting").count() == 0
