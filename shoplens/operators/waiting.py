"""How long customers take to come back after their first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import iso_date


def second_order_wait(shop_orders: DataFrame, as_of: str | dt.date = "2024-12-01") -> DataFrame:
    """The share of customers still without a second order day, by days since the first one.

    Completed orders of a known customer id with a valid day up to ``as_of`` count. Customers with one
    order day haven't failed to return: they are watched until ``as_of`` and drop out of the count
    then (a Kaplan-Meier curve). One row per wait that occurs: ``days``, ``at_risk`` (customers who
    waited or were watched at least that long), ``reordered`` and ``share_waiting``.
    """
    last = F.lit(str(as_of)).cast("date")
    day = iso_date("order_date")
    counted = (F.col("status") == "Completed") & F.col("customer_id").isNotNull() & (day <= last)
    # A customer has at most as many distinct days as the shop, however many orders.
    days = F.slice(F.array_sort(F.collect_set("day")), 1, 2)
    first_two = shop_orders.where(counted).select("customer_id", day.alias("day")).groupBy("customer_id").agg(days.alias("days"))
    returned = F.size("days") == 2
    watched = F.datediff(F.when(returned, F.try_element_at("days", F.lit(2))).otherwise(last), F.col("days")[0])
    per_day = first_two.groupBy(watched.alias("days")).agg(F.count(F.lit(1)).alias("customers"), F.count_if(returned).alias("reordered"))
    # From here on there is one row per number of days.
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days")))
    waits = per_day.withColumn("at_risk", at_risk).where("reordered > 0")
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return waits.select("days", "at_risk", "reordered", share.alias("share_waiting"))
