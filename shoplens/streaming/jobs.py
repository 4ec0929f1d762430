"""Structured Streaming jobs over the shop tables as they arrive.

Each ``start_*`` function starts one streaming query that reads new files of the
shop tables from ``folder``, keeps its progress in ``<target>/_checkpoint`` and
writes its results under ``target``; ``*_result`` reads the current result. The
default trigger processes everything available and stops (``availableNow``);
pass ``trigger={"processingTime": "1 minute"}`` for a long-running job. A batch takes
up to ``files_per_batch`` new files of each table.

Restarting a query with the same ``target`` resumes from its checkpoint: rows
already processed are neither lost nor counted twice. Appending sinks rely on the
file sink's exactly-once log or on batch-numbered folders rewritten whole on a
replay; updating sinks use :class:`VersionedTable`.

Rows may arrive in any order and late rows are never dropped. Totals are kept in
logs on disk, so memory doesn't grow with the orders and keys seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import amount, fold_key, iso_date, month_label
from shoplens.functions.numeric import MONEY
from shoplens.operators.quality import SCORECARD_ISSUES, utc_today
from shoplens.sources.schemas import SHOP_SCHEMAS
from shoplens.sources.tables import read_table
from shoplens.streaming.tables import SumsLog, VersionedTable, file_system, read_stream

COMPLETED = "Completed"
AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}
#: New files of a table that one batch takes, so that a first run over a large history goes in steps.
FILES_PER_BATCH = 1000


def _start(writer, target: str, trigger: Mapping[str, object] | None) -> StreamingQuery:
    return writer.option("checkpointLocation", f"{target}/_checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start()


def _with_batch(name: str) -> T.StructType:
    """The declared schema of table ``name`` plus the ``batch`` folder column (a copy)."""
    return T.StructType(list(SHOP_SCHEMAS[name].fields) + [T.StructField("batch", T.LongType())])


def _day(as_of: str | dt.date | None) -> F.Column:
    return F.lit(str(utc_today() if as_of is None else as_of)).cast("date")


# Alerts and flags: stateless filters appended exactly once.


def start_future_dated_alerts(
    spark: SparkSession, folder: str, target: str, as_of: str | dt.date | None = None, trigger=None, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Append one alert per arriving order whose strict ISO date is after ``as_of`` (default: today in UTC).

    Alerts are deduplicated on ``order_id`` (state holds alerted ids only) and
    written by the file sink, whose log makes each append exactly once.
    """
    day = iso_date("order_date")
    alerts = (
        read_stream(spark, folder, "shop_orders", files_per_batch)
        .where(day > _day(as_of))
        .select("order_id", day.alias("order_date"), "loaded_at")
        .dropDuplicates(["order_id"])
    )
    writer = alerts.writeStream.format("parquet").option("path", f"{target}/alerts").outputMode("append")
    return _start(writer, target, trigger)


def future_dated_alerts_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("order_id bigint, order_date date, loaded_at timestamp").parquet(f"{target}/alerts")


def start_orphan_orders(spark: SparkSession, folder: str, target: str, trigger=None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Flag each arriving order whose account is NULL or missing from the customers table at that time, once.

    Each batch looks up its distinct account ids and then picks the orders of the unknown
    ones, so a busy account costs one lookup. The flags of a batch land in a folder named
    by its batch id, rewritten whole if the batch is replayed.
    """
    orders = read_stream(spark, folder, "shop_orders", files_per_batch).select("order_id", "customer_id")

    def land(batch: DataFrame, batch_id: int) -> None:
        # Read anew in every batch, since accounts are added while the stream runs.
        customers = read_table(spark, folder, "customers").select("customer_id")
        named = batch.where(F.col("customer_id").isNotNull())
        unknown = named.select("customer_id").distinct().join(customers, "customer_id", "left_anti")
        orphans = named.join(unknown, "customer_id", "left_semi").unionByName(batch.where(F.col("customer_id").isNull()))
        if batch_id:
            flagged = _orphans(spark, target).where(F.col("batch") < batch_id).select("order_id")
            orphans = orphans.join(flagged, "order_id", "left_anti")
        orphans.dropDuplicates(["order_id"]).select("order_id", "customer_id").write.mode("overwrite").parquet(
            f"{target}/orphans/batch={batch_id}"
        )

    return _start(orders.writeStream.foreachBatch(land), target, trigger)


def _orphans(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("order_id bigint, customer_id bigint, batch bigint").parquet(f"{target}/orphans")


def orphan_orders_result(spark: SparkSession, target: str, folder: str | None = None) -> DataFrame:
    """The flagged orders; given the ``folder`` of the tables, without those whose account has arrived since."""
    flagged = _orphans(spark, target).drop("batch")
    if folder is None:
        return flagged
    return flagged.join(read_table(spark, folder, "customers").select("customer_id"), "customer_id", "left_anti").select("order_id", "customer_id")


def start_line_quarantine(spark: SparkSession, folder: str, target: str, trigger=None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Split arriving lines into a clean table and a quarantine table.

    A line fails when its quantity is below 0 or its charged price is NULL or at
    most 0.00. Each batch lands in folders named by its batch id, rewritten whole
    if the batch is replayed, so every line lands exactly once.
    """
    lines = read_stream(spark, folder, "order_items", files_per_batch).select(
        "*",
        F.coalesce(F.col("quantity") < 0, F.lit(False)).alias("negative_quantity"),
        (F.col("unit_price").isNull() | (F.col("unit_price") <= 0)).alias("bad_price"),
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        failing = F.coalesce(F.col("negative_quantity") | F.col("bad_price"), F.lit(False))
        batch = batch.withColumn("_fails", failing).persist()  # both tables come from one read
        try:
            batch.where(~F.col("_fails")).select(*SHOP_SCHEMAS["order_items"].names).write.mode("overwrite").parquet(
                f"{target}/clean/batch={batch_id}"
            )
            batch.where(F.col("_fails")).select("order_item_id", "order_id", "negative_quantity", "bad_price").write.mode(
                "overwrite"
            ).parquet(f"{target}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    return _start(lines.writeStream.foreachBatch(land), target, trigger)


def line_quarantine_result(spark: SparkSession, target: str) -> DataFrame:
    schema = "order_item_id bigint, order_id bigint, negative_quantity boolean, bad_price boolean, batch bigint"
    return spark.read.schema(schema).parquet(f"{target}/quarantine").drop("batch")


def line_clean_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_with_batch("order_items")).parquet(f"{target}/clean").drop("batch")


# Running totals of what has arrived.


def start_monthly_revenue(
    spark: SparkSession, folder: str, target: str, cutoff: str = "2025-12-31", trigger=None, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep Completed revenue per month current while orders and lines arrive.

    Counted orders (Completed, strict ISO date on or before ``cutoff``) and counted
    lines (quantity above 0) may arrive in any order. Each batch logs what it adds to its orders,
    which are summed up when the result is read.
    """
    day = iso_date("order_date")
    orders = (
        read_stream(spark, folder, "shop_orders", files_per_batch)
        .where((F.col("status") == COMPLETED) & (day <= F.lit(cutoff).cast("date")))
        .select("order_id", month_label(day).alias("month"), F.lit(None).cast(MONEY).alias("amount"), F.lit(0).cast("bigint").alias("lines"))
    )
    lines = (
        read_stream(spark, folder, "order_items", files_per_batch)
        .where(F.col("quantity") > 0)
        .select("order_id", F.lit(None).cast("string").alias("month"), amount().cast(MONEY).alias("amount"), F.lit(1).cast("bigint").alias("lines"))
    )
    return _start(_order_totals(spark, target).writer(orders.unionByName(lines)), target, trigger)


def _order_totals(spark: SparkSession, target: str) -> SumsLog:
    totals = [F.max("month").alias("month"), F.sum("amount").cast(MONEY).alias("amount"), F.sum("lines").alias("lines")]
    return SumsLog(spark, f"{target}/totals", ["order_id"], f"order_id bigint, month string, amount {MONEY}, lines bigint", totals)


def monthly_revenue_result(spark: SparkSession, target: str) -> DataFrame:
    totals = _order_totals(spark, target).read()
    sold = totals.where(F.col("month").isNotNull() & (F.col("lines") > 0))
    revenue = F.round(F.sum("amount"), 2).cast(MONEY)
    return sold.groupBy("month").agg(revenue.alias("revenue")).orderBy("month")


def start_category_revenue(spark: SparkSession, folder: str, target: str, trigger=None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep Completed revenue per normalised category current while orders and lines arrive.

    Each batch logs its lines' amounts and its Completed orders. Orders meet their lines, accounts
    and products when the result is read, so whatever arrives late brings the earlier rows
    with it. Every quantity counts and each line is rounded to two places before it is added.
    """
    orders = (
        read_stream(spark, folder, "shop_orders", files_per_batch)
        .where((F.col("status") == COMPLETED) & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("order_id", F.lit("account").alias("kind"), F.col("customer_id").alias("id"), F.lit(None).cast(MONEY).alias("amount"), F.lit(1).cast("bigint").alias("copies"))
    )
    lines = (
        read_stream(spark, folder, "order_items", files_per_batch)
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.round(amount(), 2).cast(MONEY).alias("amount"), F.lit(1).cast("bigint").alias("copies"))
    )
    return _start(_order_parts(spark, target).writer(orders.unionByName(lines)), target, trigger)


def _order_parts(spark: SparkSession, target: str) -> SumsLog:
    schema = f"order_id bigint, kind string, id bigint, amount {MONEY}, copies bigint"
    totals = [F.sum("amount").cast(MONEY).alias("amount"), F.sum("copies").alias("copies")]
    return SumsLog(spark, f"{target}/totals", ["order_id", "kind", "id"], schema, totals)


def category_revenue_result(spark: SparkSession, target: str, folder: str) -> DataFrame:
    """Revenue per category over the lines whose order, account and product are in the tables of ``folder`` by now.

    An order that was delivered as several rows counts its lines once for each.
    """
    # Every part of an order's lines meets every part of the order, so the parts needn't be summed up first.
    parts = _order_parts(spark, target).parts()
    orders = parts.where(F.col("kind") == "account").select("order_id", F.col("id").alias("customer_id"), "copies")
    sold = parts.where(F.col("kind") == "product").select("order_id", F.col("id").alias("product_id"), "amount")
    per_account = (
        sold.join(orders, "order_id")
        .groupBy("product_id", "customer_id")
        .agg(F.sum((F.col("amount") * F.col("copies")).cast(MONEY)).cast(MONEY).alias("amount"))
    )
    known = per_account.join(read_table(spark, folder, "customers").select("customer_id"), "customer_id", "left_semi")
    per_product = known.groupBy("product_id").agg(F.sum("amount").alias("amount"))
    products = read_table(spark, folder, "products").select("product_id", fold_key("category").alias("category"))
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY)
    return per_product.join(products, "product_id").groupBy("category").agg(revenue.alias("revenue")).orderBy("category")


# The scorecard: totals per key, from which the counts follow.

_SIGNALS = "kind string, key string, parent boolean, children bigint"
_KEYED_ISSUES = {
    "account": "Orphaned order->customer",
    "product": "Orphaned item->product",
    "group": "Duplicate customers",
}


def _signal(kind: str, key: F.Column | None = None, *, parent: bool = False, where: F.Column | None = None) -> F.Column:
    """What one row says of ``key``: that it exists (``parent``), or that one more row names it."""
    signal = F.struct(
        F.lit(kind).alias("kind"),
        (F.lit("") if key is None else key.cast("string")).alias("key"),
        F.lit(parent).alias("parent"),
        F.lit(0 if parent else 1).cast("bigint").alias("children"),
    )
    return signal if where is None else F.when(where, signal)


def start_quality_scorecard(
    spark: SparkSession, folder: str, target: str, as_of: str | dt.date | None = None, trigger=None, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep the seven headline quality counts current while all four tables arrive.

    Every row signals something about the account, product or name-and-e-mail group it
    concerns, or about an issue that only adds up. Signals are summed per key before they
    are logged, so a busy key is one row per batch.
    """
    account, product, email = F.col("customer_id"), F.col("product_id"), F.col("email")
    signals = {
        "customers": [
            _signal("account", account, parent=True),
            _signal("group", F.concat_ws("\u0001", fold_key("full_name"), email), where=email.isNotNull()),
            _signal("Missing emails", where=email.isNull()),
        ],
        "products": [
            _signal("product", product, parent=True),
            _signal("Negative prices", where=F.col("unit_price") < 0),
        ],
        "shop_orders": [
            _signal("account", account, where=account.isNotNull()),
            _signal("Orphaned order->customer", where=account.isNull()),
            _signal("Future-dated orders", where=iso_date("order_date") > _day(as_of)),
        ],
        "order_items": [
            _signal("product", product, where=product.isNotNull()),
            _signal("Orphaned item->product", where=product.isNull()),
            _signal("Negative quantities", where=F.col("quantity") < 0),
        ],
    }
    streams = [read_stream(spark, folder, name, files_per_batch).select(F.inline(F.array(*of_row))) for name, of_row in signals.items()]
    log = _key_totals(spark, target)
    signals_in = reduce(DataFrame.unionByName, streams).where(F.col("kind").isNotNull())
    writer = signals_in.writeStream.foreachBatch(lambda batch, batch_id: log.add(log.summed(batch), batch_id))
    return _start(writer, target, trigger)


def _key_totals(spark: SparkSession, target: str) -> SumsLog:
    totals = [F.max("parent").alias("parent"), F.sum("children").alias("children")]
    return SumsLog(spark, f"{target}/totals", ["kind", "key"], _SIGNALS, totals)


def quality_scorecard_result(spark: SparkSession, target: str) -> DataFrame:
    """The counts: orders and lines of keys that never arrived, groups of two or more, and plain sums."""
    totals = _key_totals(spark, target).read()
    kind, children = F.col("kind"), F.col("children")
    found = F.when(kind == "group", (children >= 2).cast("bigint")).when(~F.col("parent"), children).otherwise(0)
    names = F.create_map(*(F.lit(x) for pair in _KEYED_ISSUES.items() for x in pair))
    counts = totals.groupBy(F.coalesce(names[kind], kind).alias("issue")).agg(F.sum(found).alias("found"))
    issues = spark.createDataFrame(list(enumerate(SCORECARD_ISSUES)), "place int, issue string")
    return (
        issues.join(counts, "issue", "left")
        .orderBy("place")
        .select("issue", F.coalesce("found", F.lit(0)).cast("bigint").alias("count"))
    )


ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "loaded_at"]
ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, status string, loaded_at timestamp"
#: Order ids of one stretch of the typed orders table, which is rewritten when one of them arrives.
STRETCH_IDS = 1_000_000


def _stretches(spark: SparkSession, target: str, newest: DataFrame | None, touched: list[int] | None = None) -> DataFrame:
    """The stored orders of all stretches, or of the ``touched`` ones; ``newest`` tells which batch last wrote each."""
    if newest is not None and touched is not None:
        newest = newest.where(F.col("stretch").isin(touched))
    paths = [] if newest is None else [f"{target}/rows/batch={r.batch}/stretch={r.stretch}" for r in newest.collect()]
    return spark.read.schema(ORDER_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ORDER_SCHEMA)


def start_incremental_order_load(spark: SparkSession, folder: str, target: str, trigger=None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Merge arriving order rows into a typed orders table by ``order_id``.

    A re-sent order replaces the stored row only when its ``loaded_at`` is later;
    a repeat with the same ``loaded_at`` is a re-delivery and changes nothing.
    The table is kept in stretches of order ids. A batch rewrites only those it has orders of, in
    a folder of its own, and then a small table of which batch last wrote each stretch; a
    replayed batch reads the stretches as they were before it and writes the same again. Copies
    that this run wrote and that no replay can need any more are removed.
    """
    table = VersionedTable(spark, f"{target}/newest")
    arriving = read_stream(spark, folder, "shop_orders", files_per_batch).withColumn("order_date", iso_date("order_date"))
    stretch = F.coalesce(F.floor(F.col("order_id") / STRETCH_IDS), F.lit(-1)).cast("bigint")
    copies: dict[int, list[int]] = {}

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = [r.stretch for r in batch.select(stretch.alias("stretch")).distinct().collect()]
        if not touched:
            return
        before = table.latest(before=batch_id)
        stored = _stretches(spark, target, before, touched).withColumn("_rank", F.lit(1))
        incoming = stored.unionByName(batch.select(*ORDER_COLUMNS).withColumn("_rank", F.lit(0)))
        merged = incoming.groupBy("order_id").agg(F.max_by(F.struct(*ORDER_COLUMNS), F.struct("loaded_at", "_rank")).alias("row"))
        placed = merged.select("row.*").withColumn("stretch", stretch).repartition("stretch")
        placed.write.mode("overwrite").partitionBy("stretch").parquet(f"{target}/rows/batch={batch_id}")
        written = spark.createDataFrame([(s, batch_id) for s in touched], "stretch bigint, batch bigint")
        others = written if before is None else written.unionByName(before.where(~F.col("stretch").isin(touched)))
        table.commit(others.coalesce(1), batch_id)
        for number in touched:
            *old, previous = [b for b in copies.get(number, []) if b != batch_id] or [None]
            copies[number] = [b for b in (previous, batch_id) if b is not None]
            for made in old:
                files, path = file_system(spark, f"{target}/rows/batch={made}/stretch={number}")
                files.delete(path, True)

    return _start(arriving.writeStream.foreachBatch(merge), target, trigger)


def incremental_order_load_result(spark: SparkSession, target: str) -> DataFrame:
    return _stretches(spark, target, VersionedTable(spark, f"{target}/newest").latest())
