"""Jobs with a target folder replace their output, resume streams and leave untouched parts alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal as D

import pytest

from shoplens import jobs
from shoplens.__main__ import main
from shoplens.operators.accounts import customer_master
from shoplens.operators.quality.register import KEYS, defect_register
from shoplens.plans.restatement import restate_late_orders
from shoplens.sources.tables import load_tables, read_shop_tables, table_path
from shoplens.sources.workspace import TARGET
from tests.conftest import make_tables

EARLY, LATE = (dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 8))


@pytest.fixture()
def target(spark, scratch):
    spark.conf.set(TARGET, scratch)
    yield scratch
    spark.conf.unset(TARGET)


def test_a_registered_stream_goes_on_where_it_stopped(spark, target):
    # Made-up orders in two deliveries; the second run must alert for the new one only.
    landing = f"{target}/landing"
    for order in (1, 2):
        rows = [(order, 10, "2999-01-01", "Pending", EARLY)]
        make_tables(spark, shop_orders=rows).shop_orders.write.mode("append").parquet(table_path(landing, "shop_orders"))
        found = jobs.stream_future_dated_alerts(spark, landing)
        assert sorted(r.order_id for r in found.collect()) == list(range(1, order + 1))


def test_a_rerun_replaces_partial_output(spark, data_root, target):
    folder = os.path.join(data_root, "sf0.001")
    jobs.period_review_export(spark, folder, n=3)
    stale = f"{target}/period_review_export/top_customers/part-stale.csv"
    shutil.copy(glob.glob(f"{target}/period_review_export/top_customers/part-*.csv")[0], stale)
    rows = {r["name"]: (r["rows"], r["status"]) for r in jobs.period_review_export(spark, folder, n=4).collect()}
    assert rows["top_customers"] == (4, "ok") and len(rows) == 5 and not os.path.exists(stale)


def test_command_line_passes_target_and_arguments(spark, data_root, scratch, capsys):
    folder = os.path.join(data_root, "sf0.001")
    try:
        assert main(["period_review_export", folder, "--target", scratch, "--set", "n=2"]) == 0
    finally:
        spark.conf.unset(TARGET)
    assert f"{scratch}/period_review_export" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["top_customers", folder, "--set", "nonsense=2"])


def test_every_file_of_a_table_is_checked(spark, data_root, scratch):
    t = read_shop_tables(spark, os.path.join(data_root, "sf0.001"))
    path = table_path(scratch, "customers")
    t.customers.coalesce(1).write.parquet(path)
    t.customers.drop("email").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="missing column email"):
        load_tables(spark, scratch, f"{scratch}/out")


def test_restatement_replaces_only_touched_months(spark, scratch):
    # Made-up orders: January is complete at the first publication, February gains an order later.
    orders = [(1, 1, "2024-01-05", "Completed", EARLY), (2, 1, "2024-02-05", "Completed", EARLY), (3, 1, "2024-02-06", "Completed", LATE)]
    t = make_tables(spark, shop_orders=orders, order_items=[(i, i, 1, 2, D("1.50")) for i in (1, 2, 3)])

    def run():
        rows = restate_late_orders(t, scratch, "2024-07-01 00:00:00Z", "2025-12-31").collect()
        files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/monthly_revenue/month=*/*.parquet")}
        return [tuple(r) for r in rows], files

    rows, files = run()
    assert rows == [("2024-02", D("3.00"), D("6.00"), 1)] and len(files) == 2
    assert run() == (rows, files)
    published = spark.read.parquet(f"{scratch}/monthly_revenue").collect()
    assert sorted((str(r.month), r.revenue) for r in published) == [("2024-01", D("3.00")), ("2024-02", D("6.00"))]


def test_register_and_clean_rows_split_every_table(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        t = read_shop_tables(spark, os.path.join(data_root, folder))
        register = defect_register(t, f"{scratch}/{folder}", "2026-01-01")
        assert register.distinct().count() == register.count()
        counts = {r.check_name: r["count"] for r in register.groupBy("check_name").count().collect()}
        for check in (jobs.orphan_counts, jobs.invalid_values, jobs.missing_values):
            for r in check(spark, os.path.join(data_root, folder)).collect():
                assert counts.get(r.check_name, 0) == r.affected_rows, r.check_name
        for name, df in t.items():
            ids = register.where(register.table_name == name).select("row_id").distinct()
            clean = spark.read.parquet(f"{scratch}/{folder}/clean/{name}")
            assert clean.count() + df.join(ids, df[KEYS[name]] == ids.row_id, "left_semi").count() == df.count()


def test_orders_move_to_the_surviving_account(spark, scratch):
    # Made-up accounts: 2 re-registers 1; 3 has no e-mail and stays apart; account 9 is unknown.
    people = [(1, "Ann", "a@x.org", "Oslo", None), (2, " ANN ", "a@x.org", None, "2024-01-02"), (3, "Ann", None, None, "x")]
    t = make_tables(spark, customers=people, shop_orders=[(i, c, None, "Completed", EARLY) for i, c in ((5, 2), (6, 3), (7, 9))])
    got = {r.customer_id: (r.account_count, r.city, r.completed_orders) for r in customer_master(t, scratch).collect()}
    assert got == {1: (2, "Oslo", 1), 3: (1, None, 1)}
    assert {(r.order_id, r.customer_id) for r in spark.read.parquet(f"{scratch}/orders").collect()} == {(5, 1), (6, 3)}
