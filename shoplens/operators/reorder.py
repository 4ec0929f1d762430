"""The chance that a past buyer orders again, learned from what earlier buyers went on to do."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import iso_date

#: Past cut days, one horizon apart, whose buyers the model learns from.
PAST_CUTS = 4
#: Days before a cut in which a buyer's recent orders are counted.
RECENT = (30, 90, 180, 365)
#: Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def buyers_at(orders: DataFrame, cuts: list[dt.date], horizon: int) -> DataFrame:
    """What was known of each buyer at each of ``cuts``, and whether an order followed within ``horizon`` days.

    ``orders`` holds ``customer_id, day``. Returns a row per buyer and cut: counts of orders
    on a log scale, days since the last and the first one, and ``ordered_again``.
    """
    cut = F.explode(F.array(*(F.lit(str(c)).cast("date") for c in cuts)))
    before = F.datediff("cut", "day")  # days from the order to the cut; 0 and less lies after it
    past = F.when(before > 0, before)
    known = orders.withColumn("cut", cut).where(before > -horizon).groupBy("customer_id", "cut").agg(
        F.log1p(F.count(past)).alias("orders"),
        *(F.log1p(F.count_if((before > 0) & (before <= days))).alias(f"orders_{days}") for days in RECENT),
        F.log1p(F.min(past)).alias("since_last"),
        F.log1p(F.max(past)).alias("since_first"),
        F.max(before <= 0).alias("ordered_again"),
    )
    return known.where(F.col("since_last").isNotNull())


def reorder_likelihood(shop_orders: DataFrame, target: str, cut_day: str = "2024-06-01", horizon: int = 90) -> DataFrame:
    """For every buyer before ``cut_day``, the predicted chance of another order within ``horizon`` days, and the outcome.

    Completed orders with a customer and a valid day count. The logistic model learns from the
    same buyers at earlier cut days, each at least a horizon before ``cut_day``, so no order
    from ``cut_day`` on takes part; it is saved under ``target``/model, replacing an earlier
    one. Without any earlier buyer to learn from, every chance is one half and no model is saved.
    Returns ``customer_id, ordered_again, probability``.
    """
    day = iso_date("order_date")
    counted = (F.col("status") == "Completed") & F.col("customer_id").isNotNull() & day.isNotNull()
    orders = shop_orders.where(counted).select("customer_id", day.alias("day"))
    cut = dt.date.fromisoformat(cut_day)
    past_cuts = [cut - dt.timedelta(days=horizon * k) for k in range(1, PAST_CUTS + 1)]
    now = buyers_at(orders, [cut], horizon)
    past = buyers_at(orders.where(F.col("day") < F.lit(cut_day).cast("date")), past_cuts, horizon)
    if past.isEmpty():
        return now.select("customer_id", "ordered_again", F.lit(0.5).alias("probability"))

    features = [c for c in now.columns if c not in ("customer_id", "cut", "ordered_again")]
    steps = [
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50),
    ]
    model = Pipeline(stages=steps).fit(past.withColumn("label", F.col("ordered_again").cast("double")))
    model.write().overwrite().save(f"{target}/model")
    # A model read back holds no training summary, and with it no session that would have to go to the executors.
    model = PipelineModel.load(f"{target}/model")
    chance = vector_to_array("probability")[1]
    return model.transform(now).select(
        "customer_id", "ordered_again", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance)).alias("probability")
    )
