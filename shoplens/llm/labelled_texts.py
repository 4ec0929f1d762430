"""Choosing labelled texts to learn from without moving the texts of all others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, wanted: Mapping[int, float]) -> tuple[DataFrame, dict[int, int]]:
    """About ``wanted[y]`` whole texts of every label ``y``, as ``key, label, text``, and how many rows have each label.

    ``documents`` holds ``doc_id, text`` and ``labels`` holds ``doc_id`` and ``label``. Ids meet labels
    first; only texts of the ids that their hash picks are fetched, at most twice the number
    wanted. Null texts, and labels that are not wanted or name no document, are left out.
    """
    known = labels.where(F.col(label).isin(*wanted)).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    counts = dict.fromkeys(wanted, 0) | {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.element_at(F.create_map(*(F.lit(x) for y, n in wanted.items() for x in (y, n / max(1, counts[y])))), F.col("label"))
    most = int(2 * sum(wanted.values()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share * 2**20).distinct().limit(most)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select(F.xxhash64("doc_id").alias("key"), "label", "text").limit(most), counts
