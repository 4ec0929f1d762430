"""Interleaving sources so that every stretch of training data follows the target weights.

Each source's rows are shuffled and cut into blocks. Like tasks that share one processor
fairly, block ``j`` of a source with weight ``w`` (its share of all slots) may run from slot
``j / w`` on and must have run by slot ``(j + 1) / w``. Giving each slot to the block with the
earliest deadline among those released meets every deadline, so that at any slot each
source is less than one block away from its exact share.

With weights in whole parts the schedule repeats after as many slots as there are parts.
Only that one period is worked out, for a handful of phases: a phase ends at the slot where
a source runs out, and the others then share its part and count their shares anew. Rows look
their slots up; none are dropped or repeated.

Sources too many or too small for a part of their own share one stream with the sum of their
weights, which has a schedule of its own. Those of about equal size weigh the same there and
form a class. With ``m`` sources in a class, block ``j`` of each may run from the class's slot
``j * m`` on and must have run by ``(j + 1) * m``, so they take turns; the classes themselves
are scheduled like the large sources. Every source thus has release times and deadlines, and
strays by less than two blocks at worst. One that runs out leaves its part to its class.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import content_hash
from shoplens.llm.numbering import SLICES, group_label, numbered

#: The stream of all sources without a weight of their own.
REST = "rest"
#: Whole parts that the weights are rounded to, about.
PARTS = 1000


def one_period(parts: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each stream in a period of ``sum(parts)`` slots, earliest deadline first."""
    period = sum(parts.values())
    released: list[list[tuple[int, str]]] = [[] for _ in range(period)]
    for stream, n in parts.items():
        for j in range(n):
            released[j * period // n].append((-(-(j + 1) * period // n), stream))
    waiting: list[tuple[int, str]] = []
    slots: dict[str, list[int]] = {stream: [] for stream in parts}
    for slot, new in enumerate(released):
        for block in new:
            heapq.heappush(waiting, block)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


def phases(blocks: Mapping[str, int], parts: Mapping[str, int]) -> list[dict]:
    """The plan for streams with so many ``blocks`` and weight ``parts``: a row per phase and stream.

    The weights hold until a stream runs out; the phase ends at that slot, inside a period if need be.
    """
    left, first, plan = {s: n for s, n in blocks.items() if n}, 0, []
    while left:
        now = {s: parts[s] for s in left}
        period, slots_of = sum(now.values()), one_period(now)
        end = min((n - 1) // now[s] * period + slots_of[s][(n - 1) % now[s]] + 1 for s, n in left.items())
        done = {s: end // period * now[s] + bisect_left(slots_of[s], end % period) for s in left}
        for stream, slots in slots_of.items():
            start = blocks[stream] - left[stream]
            plan.append(
                {
                    "stream": stream,
                    "from_block": start,
                    "to_block": start + done[stream],
                    "first_slot": first,
                    "period": period,
                    "slots": slots,
                }
            )
        first += end
        left = {s: m for s, n in left.items() if (m := n - done[s])}
    return plan


def whole_parts(weights: Mapping[str, float]) -> dict[str, int]:
    """``weights`` in proportion, as about :data:`PARTS` whole parts, one at least for each."""
    total = sum(weights.values())
    return {s: max(1, round(PARTS * w / total)) for s, w in weights.items()}


def class_plans(classes: Mapping[int, tuple[int, float]]) -> list[tuple[list[int], list[dict]]]:
    """Schedules for classes with so many blocks and so much weight: the members of each and its plan.

    Classes lighter than a part share the stream :data:`REST` of a schedule, which the next one fills.
    """
    plans, left = [], dict(classes)
    while left:
        whole = sum(weight for _, weight in left.values())
        now = {c: left.pop(c) for c, (_, weight) in list(left.items()) if weight * PARTS >= whole}
        inner = {REST: (sum(n for n, _ in left.values()), sum(weight for _, weight in left.values()))}
        streams = {str(c): size for c, size in now.items()} | inner
        plans.append((list(now), phases({s: n for s, (n, _) in streams.items()}, whole_parts({s: w for s, (_, w) in streams.items()}))))
    return plans


def _size_class(rows: str) -> Column:
    """Equal for sources whose numbers of ``rows`` share their three leading bits, so within a quarter of each other."""
    low_bits = f"greatest(length(bin({rows})) - 3, 0)"
    return F.expr(f"CAST(8 * {low_bits} + shiftright({rows}, {low_bits}) AS INT)")


def _taking_turns(rows: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Number the blocks of each size class by their deadlines, as ``block``.

    ``rows`` has each row's ``own_block`` and ``place`` within its source ``own`` of ``own_rows`` rows.
    """
    turn = F.pmod(F.xxhash64(F.lit(seed), "own"), F.lit(2**20)) / 2**20
    # Sources of a class have about equally many blocks, so slices by the block and the turn are about even.
    largest = F.expr("shiftleft(size_class % 8 + 1L, size_class DIV 8)")
    most_blocks = F.ceil(largest / block_rows)
    placed = rows.withColumn("size_class", _size_class("own_rows")).withColumn("turn", turn)
    sliced = placed.withColumn("slice", F.floor((F.col("own_block") + F.col("turn")) / most_blocks * SLICES))
    opens = (F.col("place") == 0).cast("bigint")
    earlier = Window.partitionBy("size_class").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("size_class", "slice").agg(F.sum(opens).alias("opened"))
    starts = starts.select("size_class", "slice", F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("size_class", "slice").orderBy("own_block", "turn", "own", "place")
    so_far = F.sum(opens).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sliced.join(starts, ["size_class", "slice"]).withColumn("block", F.col("start") + so_far - 1)


def _with_slots(rows: DataFrame, plan: list[dict]) -> DataFrame:
    """Add the ``slot`` that ``plan`` gives each row's ``stream`` and ``block``; null for streams that it doesn't hold."""
    kind = "array<struct<planned: string, from_block: bigint, to_block: bigint, first_slot: bigint, period: bigint, slots: array<bigint>>>"
    # The plan has at most one phase per stream and a slot per weight part in each.
    literal = F.lit(json.dumps([{"planned": phase["stream"]} | phase for phase in plan]))
    schedule = rows.sparkSession.range(1).select(F.inline(F.from_json(literal, kind)))
    slot = "first_slot + (block - from_block) DIV size(slots) * period + slots[CAST((block - from_block) % size(slots) AS INT)]"
    found = rows.join(F.broadcast(schedule), F.expr("stream = planned AND block >= from_block AND block < to_block"), "left")
    return found.select(*rows.columns, F.expr(slot).alias("slot"))


def _streams(source: Column, named: list[str]) -> Column:
    return F.when(source.isin(named), source).otherwise(REST) if named else F.lit(REST)


def mixing_slots(
    documents: DataFrame, weights: Mapping[str, int] | None = None, *, block_rows: int = 32, max_streams: int = 64, seed: int = 1
) -> DataFrame:
    """Give every row its place in the mixture: ``doc, stream, block, slot, place, slots``.

    ``doc`` is the whole row of ``documents``, which needs ``doc_id`` and ``source``. Blocks
    of up to ``block_rows`` rows of one source run in order of ``slot``, rows of a block in order
    of ``place``; ``slots`` is the number of slots. ``weights`` gives the parts of named sources
    and, under ``rest``, of all others together (1 if not given). Without ``weights``, every
    source weighs the square root of its rows, which favours small ones. The ``max_streams`` - 1
    largest are streams of their own if they weigh a part at least; the others form the rest,
    which weighs as much as they do together. Rows without a source are one source of the
    rest. Only the last block of a source can be short. An empty table gives an empty result.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        largest = counts.where(F.col("source").isNotNull() & (F.col("source") != REST))
        named = [r.source for r in largest.orderBy(F.desc("n"), "source").limit(max_streams - 1).collect()]
    else:
        named = [s for s in weights if s != REST]
    # A row per stream and, for the rest, per class of sources of about equal size.
    measures = [F.sum(F.ceil(F.col("n") / block_rows)).alias("blocks"), F.sum(F.sqrt("n")).alias("weight")]
    found = counts.groupBy(_streams(F.col("source"), named).alias("stream"), _size_class("n").alias("size_class")).agg(*measures).collect()
    if weights is None:
        whole = sum(r.weight for r in found)
        named = [r.stream for r in found if r.stream != REST and r.weight * PARTS >= whole]
    sizes, heft, classes = Counter(), Counter(), defaultdict(lambda: (0, 0.0))
    for r in found:
        stream = r.stream if r.stream in named else REST
        sizes[stream] += r.blocks
        heft[stream] += r.weight
        if stream == REST:
            blocks, weight = classes[r.size_class]
            classes[r.size_class] = (blocks + r.blocks, weight + r.weight)
    parts = {REST: 1} | dict(weights) if weights is not None else whole_parts(heft)

    rows = documents.select(
        F.struct("*").alias("doc"),
        _streams(F.col("source"), named).alias("stream"),
        group_label(F.col("source")).alias("own"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).alias("slice"),
    )
    shuffled = [F.xxhash64(F.lit(seed + 1), "doc.doc_id"), F.col("doc.doc_id"), content_hash(documents, "doc")]

    def in_blocks(some: DataFrame) -> DataFrame:
        ranked = numbered(some, "own", "slice", shuffled, number="rank", total="own_rows").drop("slice")
        return ranked.withColumn("own_block", F.expr(f"rank DIV {block_rows}")).withColumn("place", F.col("rank") % block_rows)

    placed = []
    if classes:
        rest = _taking_turns(in_blocks(rows.where(F.col("stream") == REST)), block_rows, seed)
        rest = rest.select("doc", "place", "size_class", "block")
        plans = class_plans(classes)
        for depth in reversed(range(len(plans))):
            members, plan = plans[depth]
            deeper = [c for inner, _ in plans[depth + 1 :] for c in inner]
            size_class = F.col("size_class")
            stream = F.when(size_class.isin(members), size_class.cast("string")).when(size_class.isin(deeper), REST)
            slotted = _with_slots(rest.withColumn("stream", stream), plan)
            rest = slotted.select("doc", "place", "size_class", F.coalesce("slot", "block").alias("block"))
        placed.append(rest.select("doc", F.lit(REST).alias("stream"), "block", "place"))
    if named or not placed:
        own = in_blocks(rows.where(F.col("stream") != REST))
        placed.append(own.select("doc", "stream", F.col("own_block").alias("block"), "place"))
    return _with_slots(reduce(DataFrame.unionByName, placed), phases(sizes, parts)).select(
        "doc", "stream", "block", "slot", F.col("place").cast("int").alias("place"), F.lit(sum(sizes.values())).cast("bigint").alias("slots")
    )


def mixed_order(documents: DataFrame, weights: Mapping[str, int] | None = None, **options) -> DataFrame:
    """``documents`` itself, its rows in the order of the mixture from partition to partition.

    Options are those of :func:`mixing_slots`. Written out, file ``k`` holds the ``k``-th
    stretch of the mixture.
    """
    files = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = mixing_slots(documents, weights, **options)
    stretch = F.expr(f"CAST(slot * {files} DIV slots AS INT)")
    return placed.repartitionById(files, stretch).sortWithinPartitions("slot", "place").select("doc.*")
