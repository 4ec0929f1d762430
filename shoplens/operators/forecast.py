"""How much each past buyer will order over the next months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from math import exp, expm1, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import amount, iso_date
from shoplens.sources.tables import ShopTables

#: A buyer's own mean order value counts as much as the shop's after so many orders.
VALUE_ORDERS = 4.0
#: Orders that a class of silence must promise before its own outcome counts as much as that of all.
CLASS_ORDERS = 50.0
#: Classes of silence: the time since the last order, in the buyer's own usual gaps.
SILENCE = (0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0)


def fit_rates(buyers: Mapping[int, int]) -> tuple[float, float]:
    """Shape and scale of the buyers' order rates, from how many ``buyers`` had each number of orders.

    Each buyer orders at a steady rate of its own and the rates follow a gamma distribution, so the
    numbers follow a negative binomial one, of which only those above 0 are seen. The scale is in
    units of the time watched. The likelihood is climbed by ever smaller steps.
    """

    def likelihood(shape: float, scale: float) -> float:
        idle = shape * log(scale / (scale + 1))
        seen = log(-expm1(idle))
        return sum(n * (lgamma(shape + x) - lgamma(shape) - lgamma(x + 1) + idle - x * log(scale + 1) - seen) for x, n in buyers.items())

    at, step = (0.0, 0.0), 1.0  # logarithms
    best = likelihood(1.0, 1.0)
    while step > 1e-3:
        around = [(at[0] + a * step, at[1] + b * step) for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]
        value, place = max((likelihood(exp(a), exp(b)), (a, b)) for a, b in around if max(abs(a), abs(b)) < 12)
        if value > best:
            best, at = value, place
        else:
            step /= 2
    return exp(at[0]), exp(at[1])


def _buyers(orders: DataFrame, cut: dt.date) -> DataFrame:
    """Each buyer before ``cut``: past orders, their revenue, and days since the first and the last one."""
    gone = F.datediff(F.lit(str(cut)).cast("date"), "day")
    return orders.where(gone > 0).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("past_orders"), F.sum("revenue").cast("double").alias("past_revenue"), F.max(gone).alias("first"), F.min(gone).alias("last")
    )


def _expected(buyers: DataFrame, horizon: int) -> DataFrame:
    """``buyers`` with the orders that each one's rate promises for ``horizon`` days, and its class of ``silence``."""
    counts = {r.past_orders: r.n for r in buyers.groupBy("past_orders").agg(F.count(F.lit(1)).alias("n")).collect()}
    watched = buyers.agg(F.max("first")).first()[0]
    shape, scale = fit_rates(counts) if counts else (1.0, 1.0)
    promised = (F.col("past_orders") + shape) / (scale + 1) * horizon / (watched or 1)
    gaps = F.col("last") * F.col("past_orders") / F.col("first")
    return buyers.withColumn("promised", promised).withColumn("silence", sum((gaps > g).cast("int") for g in SILENCE))


def customer_order_forecast(t: ShopTables, cut_day: str = "2024-06-01", horizon: int = 180) -> DataFrame:
    """Expected orders and revenue of every past buyer in the ``horizon`` days from ``cut_day`` on, beside the orders that came.

    Completed orders with a customer and a valid day count. A buyer's rate is drawn from its own past and
    that of all buyers (see :func:`fit_rates`). Buyers stop unseen, so the promise is corrected by how
    it would have done one horizon earlier among buyers who had been silent as long. Nothing is
    learned from orders on or after ``cut_day``. Returns ``customer_id, past_orders, actual_orders,
    expected_orders, expected_revenue``.
    """
    cut = dt.date.fromisoformat(cut_day)
    earlier = cut - dt.timedelta(days=horizon)
    day = iso_date("order_date")
    counted = (F.col("status") == "Completed") & F.col("customer_id").isNotNull() & (day < F.lit(str(cut + dt.timedelta(days=horizon))).cast("date"))
    orders = t.shop_orders.where(counted).select("order_id", "customer_id", day.alias("day"))
    values = t.order_items.where(F.col("quantity") > 0).groupBy("order_id").agg(F.sum(amount()).alias("revenue"))
    past = orders.where(F.col("day") < F.lit(cut_day).cast("date")).join(values, "order_id", "left")

    def came(since: dt.date) -> DataFrame:
        return orders.where(F.datediff("day", F.lit(str(since)).cast("date")).between(0, horizon - 1)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("came"))

    tried = _expected(_buyers(past, earlier), horizon).join(came(earlier), "customer_id", "left")
    outcome = {r.silence: (r.came or 0, r.promised) for r in tried.groupBy("silence").agg(F.sum("came").alias("came"), F.sum("promised").alias("promised")).collect()}
    whole = (sum(c for c, _ in outcome.values()) + 1) / (sum(p for _, p in outcome.values()) + 1)
    factors = {s: (outcome.get(s, (0, 0))[0] + CLASS_ORDERS * whole) / (outcome.get(s, (0, 0))[1] + CLASS_ORDERS) for s in range(len(SILENCE) + 1)}

    now = _buyers(past, cut)
    mean = now.agg(F.sum("past_revenue") / F.sum("past_orders")).first()[0] or 0.0
    factor = F.array(*(F.lit(float(factors[s])) for s in sorted(factors)))
    value = (F.coalesce("past_revenue", F.lit(0.0)) + VALUE_ORDERS * float(mean)) / (F.col("past_orders") + VALUE_ORDERS)
    expected = _expected(now, horizon).withColumn("expected_orders", F.col("promised") * factor[F.col("silence")])
    return expected.join(came(cut), "customer_id", "left").select(
        "customer_id", "past_orders", F.coalesce("came", F.lit(0)).cast("bigint").alias("actual_orders"), "expected_orders", (F.col("expected_orders") * value).alias("expected_revenue")
    )
