"""Dealing rows out so that what one task holds doesn't grow with the tables.

Left to itself, adaptive execution merges shuffle partitions up to a size in compressed
bytes. Rows of a few ids pack so well that millions of them fit, and the sorts and hash
tables of such a task take gigabytes. Large tables are therefore dealt out by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a large table that one task takes.
ROWS_PER_TASK = 500_000
#: More partitions than this cost a shuffle more than they save; tasks then take more rows each.
MOST_TASKS = 20_000


def tasks_for(table: DataFrame) -> int:
    """Tasks to deal the rows of ``table`` to; 0 if Spark's own choice, a task per core or more, is enough.

    Counts the rows, which for Parquet files takes their footers only.
    """
    tasks = min(MOST_TASKS, table.count() // ROWS_PER_TASK)
    return tasks if tasks > table.sparkSession.sparkContext.defaultParallelism else 0


def deal(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` with the rows of each key together in one of ``tasks`` partitions; unchanged for 0."""
    return df.repartition(tasks, *keys) if tasks else df
