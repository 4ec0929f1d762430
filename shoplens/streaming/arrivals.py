"""Streams that follow rows by their arrival time and forget them once their time is up.

Rows arrive in the order of ``loaded_at``, so the newest one tells how far time has come. When
nothing arrives, nothing would move on either: the last run of orders would never end. Each start
of a stream therefore notes the time in a small clock table, which is read as a stream beside the
others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.jobs import _start
from shoplens.streaming.tables import VersionedTable, read_stream

#: Rows with equal times can come in different batches, so time is taken to be this much behind the newest row.
MARGIN = "1 second"


def _clock(spark: SparkSession, target: str, wait: dt.timedelta, now: dt.datetime | None) -> DataFrame:
    """A stream of one ``loaded_at`` per start of the query: the time up to which everything has surely arrived.

    That is one ``wait`` before ``now`` (by default the present), so that rows still on their way are in time.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    path = f"{target}/clock"
    spark.createDataFrame([(now - wait,)], "loaded_at timestamp").write.mode("append").parquet(path)
    return spark.readStream.schema("loaded_at timestamp").parquet(path)


def start_order_bursts(
    spark: SparkSession, folder: str, target: str, gap: dt.timedelta = dt.timedelta(hours=12), minimum: int = 3, now: dt.datetime | None = None, trigger=None
) -> StreamingQuery:
    """Report each account's runs of at least ``minimum`` orders, none more than ``gap`` after the one before.

    A run is reported once, when no further order can join it, and then leaves the state. Orders of
    every status count; those without an account don't.
    """
    orders = read_stream(spark, folder, "shop_orders").where(F.col("customer_id").isNotNull()).select("customer_id", "loaded_at", F.lit(1).alias("order"))
    ticks = _clock(spark, target, gap, now).select(F.lit(None).cast("bigint").alias("customer_id"), "loaded_at", F.lit(0).alias("order"))
    run = F.session_window("loaded_at", f"{gap.total_seconds():.0f} seconds")
    runs = (
        orders.unionByName(ticks)
        .withWatermark("loaded_at", MARGIN)
        .groupBy("customer_id", run)
        .agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.sum("order").alias("orders"))
        .where(F.col("orders") >= max(1, minimum))
    )
    bursts = runs.select("customer_id", "first_loaded_at", "last_loaded_at", "orders")
    return _start(bursts.writeStream.format("parquet").option("path", f"{target}/bursts").outputMode("append"), target, trigger)


def order_bursts_result(spark: SparkSession, target: str) -> DataFrame:
    schema = "customer_id bigint, first_loaded_at timestamp, last_loaded_at timestamp, orders bigint"
    return spark.read.schema(schema).parquet(f"{target}/bursts")


def start_delivery_gaps(
    spark: SparkSession, folder: str, target: str, wait: dt.timedelta = dt.timedelta(hours=24), now: dt.datetime | None = None, trigger=None
) -> StreamingQuery:
    """Match order headers with order lines of the same order that arrive at most ``wait`` before or after.

    Matched lines are written at once. A header or line that stays alone is written when its wait is
    over. All land in one table, parted by what is ``missing``: ``lines``, ``header`` or ``nothing``.
    Rows whose wait goes on are handed from batch to batch in a table of their own, so that a batch
    over a long history sorts its rows on disk and needn't hold them in memory. A replayed batch
    finds the waiting rows of the batch before it and writes the same again.
    """
    waiting = VersionedTable(spark, f"{target}/waiting")
    micros = wait // dt.timedelta(microseconds=1)

    def side(table: str, missing: str, row_id: str) -> DataFrame:
        return read_stream(spark, folder, table).select(F.lit(missing).alias("missing"), F.col(row_id).alias("row_id"), "order_id", "loaded_at", F.lit(False).alias("met"))

    ticks = _clock(spark, target, wait, now).select(
        F.lit(None).cast("string").alias("missing"), F.lit(None).cast("bigint").alias("row_id"), F.lit(None).cast("bigint").alias("order_id"), "loaded_at", F.lit(False).alias("met")
    )
    arriving = side("shop_orders", "lines", "order_id").unionByName(side("line_arrivals", "header", "order_item_id")).unionByName(ticks)

    def settle(batch: DataFrame, batch_id: int) -> None:
        before = waiting.latest(before=batch_id)
        known = batch if before is None else batch.unionByName(before)
        newest = known.agg(F.max("loaded_at")).first()[0]
        if newest is None:
            return
        over = F.lit(newest) - F.expr(f"INTERVAL {MARGIN}") - F.expr(f"INTERVAL {micros} MICROSECONDS")
        rows = known.where("missing IS NOT NULL AND loaded_at IS NOT NULL")
        found = _met(rows, micros)
        matched = F.col("met") & (F.col("missing") == "header") & ~F.col("met_before")
        alone = ~F.col("met") & (F.col("loaded_at") < over)
        settled = found.where(matched | alone).select("row_id", "order_id", "loaded_at", F.when(matched, "nothing").otherwise(F.col("missing")).alias("missing"))
        settled.write.mode("overwrite").partitionBy("missing").parquet(f"{target}/deliveries/batch={batch_id}")
        # Whoever still waits can only have met rows of one more wait before.
        late = _met(rows.where(F.col("loaded_at") >= over - F.expr(f"INTERVAL {micros} MICROSECONDS")), micros)
        waiting.commit(late.where(F.col("loaded_at") >= over).select("missing", "row_id", "order_id", "loaded_at", "met"), batch_id)

    return _start(arriving.writeStream.foreachBatch(settle), target, trigger)


def _met(rows: DataFrame, micros: int) -> DataFrame:
    """``rows`` with ``met``: whether a header has a line of its order within ``micros``, or a line its header, now or before."""
    # Rows without an order meet nobody, so they needn't come together.
    near = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("row_id"))).orderBy(F.unix_micros("loaded_at")).rangeBetween(-micros, micros)
    other = F.min("missing").over(near) != F.max("missing").over(near)
    return rows.withColumnRenamed("met", "met_before").withColumn("met", F.col("met_before") | (other & F.col("order_id").isNotNull()))


def _deliveries(spark: SparkSession, target: str) -> DataFrame:
    schema = "row_id bigint, order_id bigint, loaded_at timestamp, batch bigint, missing string"
    return spark.read.schema(schema).parquet(f"{target}/deliveries").drop("batch")


def delivery_gaps_result(spark: SparkSession, target: str) -> DataFrame:
    """Headers without lines and lines without a header."""
    return _deliveries(spark, target).where("missing != 'nothing'").select("missing", "row_id", "order_id", "loaded_at")


def matched_lines_result(spark: SparkSession, target: str) -> DataFrame:
    """Lines whose header arrived in time."""
    return _deliveries(spark, target).where("missing = 'nothing'").select(F.col("row_id").alias("order_item_id"), "order_id", "loaded_at")
