"""Consecutive numbers within groups of any size, without putting a group into one task.

The caller names a *slice*: a small number that grows (or is arbitrary but fixed) along
the order. Rows are numbered inside (group, slice) and each slice starts where the rows
of the earlier slices end, which a table of one row per group and slice tells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices that the callers cut a group into.
SLICES = 2048


def numbered(rows: DataFrame, group: str, slice_: str, order: list[Column], *, number: str, total: str) -> DataFrame:
    """Add ``number`` (from 0, in order of slice, then ``order``) and ``total`` (rows of the group).

    ``group`` and ``slice_`` must not be null.
    """
    sizes = rows.groupBy(group, slice_).agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(group)
    starts = sizes.select(
        group,
        slice_,
        F.coalesce(F.sum("_size").over(whole.orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_size").over(whole).alias(total),
    )
    inside = F.row_number().over(Window.partitionBy(group, slice_).orderBy(*order))
    return rows.join(starts, [group, slice_]).withColumn(number, F.col("_start") + inside - 1).drop("_start")


def group_label(column: Column) -> Column:
    """A text that is never null and differs for a null and for every value of ``column``."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))
