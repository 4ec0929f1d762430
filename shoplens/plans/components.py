"""Connected components of a graph given by its links.

Every node starts with itself as its label. A round gives each node the smallest label
among its neighbours, hangs whole trees of labels below smaller ones and shortens the
paths, so a long chain collapses in a few rounds. No hub's neighbours are collected:
they meet only in partial minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.workspace import shared_root


def connected_components(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b`` of one type).

    ``component`` is the smallest node of the connected group. Links with a null end are
    ignored. Each round keeps its links in the shared ``spark.checkpoint.dir``, so a lost
    executor repeats one round at most. The loop runs until nothing changes;
    ``max_rounds`` makes it fail earlier.
    """
    shared_root(links.sparkSession)
    # Links point from the larger node to the smaller one. Each round replaces a node's
    # links by links to the smallest node around it, until every node has only that one.
    now = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    nodes = now.select(F.explode(F.array("high", "low")).alias("node")).distinct().checkpoint()
    now = now.where("high != low").distinct().checkpoint()
    mark, done = _mark(now), 0
    while True:
        large = _to_smallest(now.union(now.select("low", "high")), larger_only=True)
        small = _to_smallest(large, larger_only=False).checkpoint()
        before, mark, done = mark, _mark(small), done + 1
        if mark == before:
            break
        if max_rounds is not None and done >= max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        now = small
    return nodes.join(small.select(F.col("high").alias("node"), F.col("low").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _to_smallest(links: DataFrame, *, larger_only: bool) -> DataFrame:
    """Link the neighbours in column ``low`` of every node in ``high`` to the smallest of them and the node.

    With ``larger_only`` just the neighbours above the node are linked; else the node
    itself is linked too.
    """
    links = links.toDF("high", "low")
    smallest = links.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("to"))
    met = links.join(smallest, "high")
    if larger_only:
        moved = met.where("low > high").select(F.col("low").alias("high"), F.col("to").alias("low"))
    else:
        moved = met.select(F.explode(F.array("low", "high")).alias("high"), F.col("to").alias("low"))
    return moved.where("high != low").distinct()


def _mark(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
