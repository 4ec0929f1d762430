"""When a product's demand moved to a lasting new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import iso_date
from shoplens.plans.dealing import deal, tasks_for
from shoplens.sources.tables import ShopTables
from shoplens.sources.workspace import shared_root

#: Weeks that a stretch lasts at least.
LEAST_WEEKS = 4
#: What a cut costs, in multiples of the product's mean orders per week times the logarithm of the weeks.
CUT_PENALTY = 3.0
#: Totals closer than this part of their size are taken as equal.
TIE = 1e-10


def level_stretches(orders: np.ndarray) -> np.ndarray:
    """For each row of weekly ``orders``, where a new stretch starts, as a mask of the same shape.

    The stretches make the squared distances from their means plus the price of the cuts least. Of
    equally good cuts the fewest count, then the earliest. All rows are worked out together,
    from the last week back: the best split of the weeks from ``s`` on is a first stretch up to some
    week ``e`` and the best split from there.
    """
    rows, weeks = orders.shape
    starts = np.zeros((rows, weeks), bool)
    starts[:, :1] = True
    if weeks < 2 * LEAST_WEEKS:
        return starts
    sums = np.pad(np.cumsum(orders, axis=1, dtype=float), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(orders.astype(float) ** 2, axis=1), ((0, 0), (1, 0)))
    price = CUT_PENALTY * orders.mean(axis=1) * np.log(weeks)
    near = TIE * (1 + squares[:, -1])
    least = np.full((rows, weeks + 1), np.inf)
    least[:, weeks] = 0
    cuts, following = np.zeros((rows, weeks + 1), np.int64), np.zeros((rows, weeks + 1), np.int64)
    everyone = np.arange(rows)
    for s in range(weeks - LEAST_WEEKS, -1, -1):
        ends = np.arange(s + LEAST_WEEKS, weeks + 1)
        inside = squares[:, ends] - squares[:, [s]] - (sums[:, ends] - sums[:, [s]]) ** 2 / (ends - s)
        total = inside + least[:, ends] + np.where(ends < weeks, price[:, None], 0)
        tied = total <= total.min(axis=1, keepdims=True) + near[:, None]
        made = cuts[:, ends] + (ends < weeks)
        best = np.where(tied, made, weeks).argmin(axis=1)  # the first of the fewest
        least[:, s], cuts[:, s], following[:, s] = total[everyone, best], made[everyone, best], ends[best]
    at = following[:, 0]
    while (more := at < weeks).any():
        starts[everyone[more], at[more]] = True
        at = np.where(more, following[everyone, np.minimum(at, weeks)], at)
    return starts


def _stretches(weeks: int):
    """A function that turns rows of ``product_id, weekly`` (week numbers and orders) into rows per stretch."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            held = batch.column(1)
            orders = np.zeros((batch.num_rows, weeks), np.int64)
            entries = held.flatten()
            row = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
            orders[row, entries.field(0).to_numpy()] = entries.field(1).to_numpy()
            row, start = np.nonzero(level_stretches(orders))
            length = np.where(np.r_[row[1:] == row[:-1], False], np.r_[start[1:], 0], weeks) - start
            sums = np.pad(np.cumsum(orders, axis=1), ((0, 0), (1, 0)))
            mean = (sums[row, start + length] - sums[row, start]) / length
            columns = [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(mean)]
            yield pa.RecordBatch.from_arrays(columns, ["product_id", "week", "weeks", "mean_orders"])

    return split


def product_demand_shifts(t: ShopTables, cutoff: str = "2025-12-31") -> DataFrame:
    """Stretches of weeks in which a product's orders kept one level: ``product_id, first_day, weeks, mean_orders``.

    An order counts once for each known product on its lines of positive quantity, if it is Completed
    and dated up to ``cutoff``. Weeks are counted back from the last counted day of all products;
    an incomplete first one is left out. A product's weekly counts are few, however well it sells,
    so they meet in one row; see :func:`level_stretches` for the cuts. Rows are dealt by product and
    day first: a best seller then spreads over its days.
    """
    spark = t.order_items.sparkSession
    shared_root(spark)
    tasks = tasks_for(t.order_items)
    day = iso_date("order_date")
    orders = t.shop_orders.where((F.col("status") == "Completed") & (day <= F.lit(cutoff).cast("date"))).select("order_id", day.alias("day"))
    lines = t.order_items.where(F.col("quantity") > 0).select("order_id", "product_id")
    sold = deal(lines, tasks, "order_id").join(deal(orders, tasks, "order_id"), "order_id").dropDuplicates(["order_id", "product_id"])
    per_day = (
        deal(sold.select("product_id", "day"), tasks, "product_id", "day")
        .groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("orders"))
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .checkpoint()
    )
    span = per_day.agg(F.max("day").alias("last"), F.expr("CAST((datediff(max(day), min(day)) + 1) DIV 7 AS INT)").alias("weeks")).first()
    weeks = span.weeks or 0
    last = F.lit(span.last).cast("date")
    week = (weeks - 1 - F.floor(F.datediff(last, "day") / 7)).cast("int")
    weekly = deal(per_day, tasks, "product_id").groupBy("product_id", week.alias("week")).agg(F.sum("orders").alias("orders")).where("week >= 0")
    series = weekly.groupBy("product_id").agg(F.collect_list(F.struct("week", "orders")).alias("weekly"))
    found = series.mapInArrow(_stretches(weeks), "product_id bigint, week bigint, weeks bigint, mean_orders double")
    first_day = F.date_sub(last, (7 * (weeks - F.col("week")) - 1).cast("int"))
    return found.select("product_id", first_day.alias("first_day"), "weeks", "mean_orders")
