"""Ranks and running totals over a global order without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here the rows
are range-partitioned on the ordering instead: each range partition holds a
contiguous slice of the order (equal keys always land in the same partition), so
a rank or running sum computed inside a partition only needs the row count and
sum of all earlier partitions added to it. Those per-partition totals form a
table with one row per partition, which is broadcast back. Work and memory per
task stay bounded by the partition size whatever the input size (a single key
value shared by very many rows still lands in one partition, as it must for ties).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.workspace import shared_root

_PART = "_range_part"


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and pin each row's partition id.

    The rows are checkpointed together with their partition id: range bounds come
    from sampling, and a second evaluation (another consumer, a lost executor)
    could draw other bounds. Reading the pinned copy keeps every consumer, and
    every retry, on the same partition ids. The checkpoint goes to the cluster's
    shared ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    shared_root(spark)
    # Without an explicit count adaptive execution may merge neighbouring range
    # partitions of a small input; merged partitions stay contiguous in the order
    # and keep ties together, and the checkpoint pins the ids either way.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _offsets(ranged: DataFrame, value: str | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if value is not None:
        aggs.append(F.sum(value).alias("_part_sum"))
    per_part = ranged.groupBy(_PART).agg(*aggs)
    # One row per range partition: a bounded table, so plain windows are fine here.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    out = per_part.withColumn("_rows_before", F.coalesce(F.sum("_part_rows").over(before), F.lit(0)))
    if value is not None:
        everything = Window.partitionBy()
        out = out.withColumn("_sum_before", F.sum("_part_sum").over(before)).withColumn(
            "_sum_all", F.sum("_part_sum").over(everything)
        )
    return out.drop("_part_rows", "_part_sum")


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str,
    *,
    total_of: str | None = None,
    total_col: str = "total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = SQL ``RANK()`` over the global ``order`` (ties share a rank).

    With ``total_of`` the grand total of that column over all rows is added as
    ``total_col``, taken from the per-partition totals, so no second pass over
    the input is needed.
    """
    ranged = _ranged(df, order, partitions)
    w = Window.partitionBy(_PART).orderBy(*order)
    local = ranged.withColumn("_local_rank", F.rank().over(w))
    offsets = _offsets(ranged, total_of)
    ranked = local.join(F.broadcast(offsets), _PART)
    ranked = ranked.withColumn(rank_col, (F.col("_rows_before") + F.col("_local_rank")).cast("bigint"))
    if total_of is not None:
        ranked = ranked.withColumnRenamed("_sum_all", total_col).drop("_sum_before")
    return ranked.drop(_PART, "_local_rank", "_rows_before")


def running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out_col: str,
    *,
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over this row and all rows before it in ``order``.

    The frame is by rows, so ``order`` should be total (end it with a unique key)
    for a deterministic result; tied rows then accumulate one at a time. With
    ``total_col`` the grand total of ``value`` is added too.
    """
    ranged = _ranged(df, order, partitions)
    w = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_sum", F.sum(value).over(w))
    offsets = _offsets(ranged, value)
    summed = local.join(F.broadcast(offsets), _PART)
    before, local_sum = F.col("_sum_before"), F.col("_local_sum")
    total = F.when(before.isNull() & local_sum.isNull(), None).otherwise(
        F.coalesce(before, F.lit(0)) + F.coalesce(local_sum, F.lit(0))
    )
    summed = summed.withColumn(out_col, total)
    if total_col is not None:
        summed = summed.withColumnRenamed("_sum_all", total_col)
    return summed.drop(_PART, "_local_sum", "_rows_before", "_sum_before", "_sum_all")
