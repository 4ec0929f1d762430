"""The exact k best partners of every query vector by inner product, as a Voronoi join.

A few pivots cut the space into cells, and queries and data are grouped by their nearest
pivot. Each cell is summed up by its size and radius, from which follow the highest and
lowest product that any query of one cell can reach with any vector of another. A query
cell needs only the data cells that can still beat the scores it is sure to reach; only
those pairs of cells meet, in packed blocks that are multiplied as matrices.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.workspace import shared_root

PIVOTS = 32
#: Vectors packed into one block of data, and queries into one block of queries.
DATA_BLOCK, QUERY_BLOCK = 1024, 256
#: About so many blocks of one data cell meet the queries in one group; larger cells are dealt to several.
GROUP_BLOCKS = 16
BLOCK = "cell int, rows int, radius double, ids binary, width int, vectors binary"


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists in ``column`` as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` in whole numbers; the dimensions may differ."""
    d = min(a.shape[1], b.shape[1])
    a, b = a[:, :d], b[:, :d]
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(d, 1) < 2**53
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T


def _cells(pivots: np.ndarray):
    def nearest(vectors: pa.Array) -> pa.Array:
        v = _matrix(vectors).astype(float)
        d = min(v.shape[1], pivots.shape[1])
        far = (pivots**2).sum(1) - 2 * v[:, :d] @ pivots[:, :d].T
        return pa.array(far.argmin(1), pa.int32())

    return F.arrow_udf(nearest, "int")


def _packed(pivots: np.ndarray, most: int):
    def block(cell: int, ids: np.ndarray, vectors: np.ndarray) -> dict:
        order = np.argsort(ids, kind="stable")
        wide = np.zeros((len(ids), max(vectors.shape[1], pivots.shape[1])))
        wide[:, : vectors.shape[1]] = vectors
        wide[:, : pivots.shape[1]] -= pivots[cell]
        kind = np.int16 if np.abs(vectors).max(initial=0) < 2**15 else np.int64
        return {
            "cell": int(cell),
            "rows": len(ids),
            "radius": float(np.sqrt((wide**2).sum(1)).max()),
            "ids": ids[order].tobytes(),
            "width": np.dtype(kind).itemsize,
            "vectors": vectors[order].astype(kind).tobytes(),
        }

    schema = pa.schema([("cell", pa.int32()), ("rows", pa.int32()), ("radius", pa.float64()), ("ids", pa.binary()), ("width", pa.int32()), ("vectors", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell."""
        for batch in batches:
            cells, ids, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            parts = [(i, min(i + most, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True) for i in range(a, b, most)]
            yield pa.RecordBatch.from_pylist([block(cells[a], ids[a:b], vectors[a:b]) for a, b in parts], schema)

    return pack


def _best(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(row[f"{side}_ids"], np.int64)
            return ids, np.frombuffer(row[f"{side}_vectors"], f"i{row[f'{side}_width']}").reshape(ids.size, -1).astype(np.int64)

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                (queries, q), (ids, v) = unpacked(row, "q"), unpacked(row, "d")
                scores = _product(q, v)
                # Data ids ascend, so a stable sort leaves ties to the smaller one; one more in case the query itself is there.
                top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                query, found = np.repeat(queries, top.shape[1]), ids[top].ravel()
                other = query != found
                columns = [query[other], found[other], np.take_along_axis(scores, top, 1).ravel()[other]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return best


def needed_cells(pivots: np.ndarray, queries: dict[int, float], data: dict[int, tuple[int, float]], k: int) -> list[tuple[int, int]]:
    """Which data cells each query cell must meet, from the cells' radii and sizes.

    ``queries`` maps a cell to its radius, ``data`` to its number of vectors and radius.
    """
    norm, pairs = np.sqrt((pivots**2).sum(1)), []
    for q, r in queries.items():
        middle = {d: float(pivots[q] @ pivots[d]) for d in data}
        reach = {d: norm[q] * radius + norm[d] * r + r * radius for d, (_, radius) in data.items()}
        sure, met = -np.inf, 0
        for d in sorted(data, key=lambda d: reach[d] - middle[d]):
            met += data[d][0]
            if met > k:  # one of them can be the query itself
                sure = middle[d] - reach[d]
                break
        slack = 1e-9 * (1 + abs(sure)) if np.isfinite(sure) else 0
        pairs += [(q, d) for d in data if middle[d] + reach[d] >= sure - slack]
    return pairs


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers; rows with a null
    id, a null vector or a null in it take no part. Returns ``query_id, rank`` (from 1)
    ``, vec_id, score``, ties to the smaller ``vec_id``; fewer rows where there are fewer
    partners. Vectors of different lengths are compared as if the shorter one ended in
    zeros. A repeated data row counts each time. Scores are exact up to the size of a long.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    valid = F.expr("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    vectors, queries = (t.where(valid).select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")) for t in (vectors, queries))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    if not chosen.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = _matrix(chosen["vector"].combine_chunks()).astype(float)

    def blocks(rows: DataFrame, most: int, side: str) -> DataFrame:
        # Cells are dealt to as many tasks as their rows fill blocks, however uneven the cells are.
        tasks = max(1, rows.count() // (PIVOTS * most))
        placed = rows.select(_cells(pivots)("vector").alias("cell"), "vec_id", "vector").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(tasks)))
        packed = placed.repartition("cell", "part").sortWithinPartitions("cell", "part").select("cell", "vec_id", "vector").mapInArrow(_packed(pivots, most), BLOCK)
        return packed.toDF(*(f"{side}_{c}" for c in packed.columns)).checkpoint()

    data, asked = blocks(vectors, DATA_BLOCK, "d"), blocks(queries, QUERY_BLOCK, "q")
    summaries = data.groupBy("d_cell").agg(F.sum("d_rows"), F.max("d_radius"), F.count(F.lit(1))).collect()
    data_cells = {r[0]: (r[1], r[2]) for r in summaries}
    groups = {r[0]: -(-r[3] // GROUP_BLOCKS) for r in summaries}
    query_cells = {r[0]: r[1] for r in asked.groupBy("q_cell").agg(F.max("q_radius")).collect()}
    pairs = needed_cells(pivots, query_cells, data_cells, k)
    # At most PIVOTS x PIVOTS pairs.
    plan = json.dumps([{"q_cell": int(q), "d_cell": int(d), "groups": groups[d]} for q, d in pairs])
    meeting = spark.range(1).select(F.inline(F.from_json(F.lit(plan), "array<struct<q_cell: int, d_cell: int, groups: bigint>>")))
    # Queries go to every group of a cell that they need, so no task has to take a whole cell.
    sent = asked.join(F.broadcast(meeting), "q_cell").withColumn("d_group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))
    per_cell = F.create_map(*(F.lit(x) for cell, n in groups.items() for x in (cell, n)))
    dealt = data.withColumn("d_group", F.pmod(F.xxhash64("d_ids"), F.element_at(per_cell, F.col("d_cell")).cast("bigint")))
    met = dealt.join(sent, ["d_cell", "d_group"]).select("q_ids", "q_width", "q_vectors", "d_ids", "d_width", "d_vectors")
    found = met.mapInArrow(_best(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, *, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: every component of ``embedding`` times ``scale``, rounded down.

    A vector that is null or holds a null, infinite or undefined component becomes null.
    """
    usable = F.expr("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    return embeddings.select("vec_id", F.when(usable, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).alias("vector"))
