"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.dealing import deal, tasks_for
from shoplens.sources.tables import ShopTables
from shoplens.sources.workspace import shared_root


def baskets(t: ShopTables) -> DataFrame:
    """``order_id, products``: each Completed order with its distinct known products of positive quantity."""
    tasks = tasks_for(t.order_items)
    lines = (
        t.order_items.where(F.col("quantity") > 0)
        .select("order_id", "product_id")
        .join(t.products.select("product_id"), "product_id", "left_semi")
    )
    completed = t.shop_orders.where(F.col("status") == "Completed").select("order_id")
    # An inner join, since Spark would move a semi join ahead of the dealing; the set drops any repeats.
    return (
        deal(lines, tasks, "order_id")
        .join(deal(completed, tasks, "order_id"), "order_id")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("products"))
    )


def product_affinity(t: ShopTables) -> DataFrame:
    """Support, confidence and lift of every pair of products that share a basket; see :func:`baskets`.

    One aggregation counts pairs, single products (a product paired with itself) and all
    baskets (the pair of NULLs); pairs are summed on the map side, so a best seller costs
    no more than its distinct partners.
    """
    shared_root(t.order_items.sparkSession)
    pairs = F.expr(
        """concat(array(struct(CAST(NULL AS BIGINT) AS a, CAST(NULL AS BIGINT) AS b)),
        flatten(transform(products, x -> transform(filter(products, y -> y >= x), y -> struct(x AS a, y AS b)))))"""
    )
    counts = baskets(t).select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    single = counts.where("a = b")
    total = counts.where("a IS NULL").select(F.col("n").alias("baskets"))  # one row
    return (
        counts.where("a < b")
        .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("pair_baskets"))
        .join(single.select(F.col("a").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(single.select(F.col("b").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
        .withColumn("baskets", total.scalar())
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            F.expr("pair_baskets / baskets").alias("support"),
            F.expr("pair_baskets / baskets_a").alias("confidence_a_b"),
            F.expr("pair_baskets / baskets_b").alias("confidence_b_a"),
            F.expr("CAST(pair_baskets AS DOUBLE) * baskets / (CAST(baskets_a AS DOUBLE) * baskets_b)").alias("lift"),
        )
    )
