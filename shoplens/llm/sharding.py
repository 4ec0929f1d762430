"""Shards that all hold the same mixture of sources.

Every source is shuffled by a seeded hash, and each of its rows gets the fraction of the
source that lies before it. Sorting all rows by that fraction interleaves the sources in
proportion, so any stretch of the order holds each source in its overall share, to within
a few rows. The order is then cut into stretches of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.numbering import SLICES, group_label, numbered


def stratified_shards(documents: DataFrame, shards: int = 16, *, seed: int = 1) -> DataFrame:
    """Deal ``documents`` (``doc_id, text, source``) to ``shards`` shards of equal row counts.

    Returns one row per row: ``doc_id, source, size`` (UTF-8 bytes of the text and one
    more), ``text_crc32, shard, slot`` (place in the shard, from 0). Shard sizes differ by
    one row at most. A source's rows in two shards differ by no more than one and the number
    of sources, however large it is. The order depends only on the seed and the rows. A null text counts as an empty one, and
    the rows without a source form a source of their own. Repeated rows keep their own
    places; with fewer rows than shards some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        group_label(F.col("source")).alias("stratum"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).alias("slice"),
    )
    shuffled = [F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    ranked = numbered(rows, "stratum", "slice", shuffled, number="rank", total="stratum_rows").drop("slice")
    spread = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("stratum_rows")).select(
        "*", F.lit(0).alias("all"), F.floor(F.col("fraction") * SLICES).alias("slice")
    )
    placed = numbered(spread, "all", "slice", [F.col("fraction"), F.col("stratum")], number="place", total="rows")
    return placed.withColumn("shard", F.expr(f"CAST(place * {shards} DIV rows AS INT)")).select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        "shard",
        F.expr(f"place - (shard * rows + {shards} - 1) DIV {shards}").alias("slot"),
    )
