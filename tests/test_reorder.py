"""Reorder chances: they beat the plain share, ignore later orders, and cope with too little to learn from."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplens.operators.reorder import reorder_likelihood
from shoplens.sources.tables import read_shop_tables
from tests.conftest import make_tables


def test_chances_beat_the_share_and_ignore_later_orders(spark, data_root, scratch):
    orders = read_shop_tables(spark, os.path.join(data_root, "sf0.01")).shop_orders
    rows = {r.customer_id: r for r in reorder_likelihood(orders, scratch).collect()}
    share = sum(r.ordered_again for r in rows.values()) / len(rows)
    plain = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    loss = -sum(math.log(r.probability if r.ordered_again else 1 - r.probability) for r in rows.values()) / len(rows)
    assert loss < 0.96 * plain
    assert PipelineModel.load(f"{scratch}/model").stages

    earlier = reorder_likelihood(orders.where(F.col("order_date") < "2024-06-01"), scratch).collect()
    assert not any(r.ordered_again for r in earlier)
    assert all(abs(r.probability - rows[r.customer_id].probability) < 1e-9 for r in earlier) and len(earlier) == len(rows)


def test_outcome_window_and_few_orders(spark, scratch):
    loaded = dt.datetime(2024, 1, 1)
    days = {1: ["2024-05-31", "2024-06-01"], 2: ["2024-05-31", "2024-08-29"], 3: ["2024-05-31", "2024-08-30"], 4: ["2024-06-01"], None: ["2024-05-01"]}
    orders = [(i * 10 + k, c, day, "Completed", loaded) for i, (c, own) in enumerate(days.items()) for k, day in enumerate(own)]
    orders += [(90, 5, "2024-05-01", "Pending", loaded), (91, 6, "2024/05/01", "Completed", loaded)]
    got = reorder_likelihood(make_tables(spark, shop_orders=orders).shop_orders, scratch).collect()
    assert {r.customer_id: r.ordered_again for r in got} == {1: True, 2: True, 3: False}
    assert all(0 < r.probability < 1 for r in got)
    assert reorder_likelihood(make_tables(spark).shop_orders, scratch).count() == 0
