"""The best documents for each of a set of word queries, exactly, without scoring most documents.

Documents are indexed in segments: for every query term the documents that hold it and how
often. A term's list is short or long. The short lists of a query are summed up front, term at
a time, into accumulators. These then act as one more list beside the long ones while documents
are visited: every stretch of documents has a highest value per list, and a stretch whose
highest values together cannot reach the query's current k-th best score is skipped. In the
others, documents drop out as soon as the lists still to be looked up cannot save them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.workspace import shared_root

#: Documents of a segment, and of a stretch with a highest value of its own.
SEGMENT, STRETCH = 1 << 14, 64
#: Entries of all lists together at which a segment ends early.
SEGMENT_ENTRIES = 4_000_000
#: A list is short if it holds less than this part of a segment's documents.
SHORT = 1 / 32
#: About so many queries are answered in one pass over the documents.
QUERIES_AT_ONCE = 2000

#: Letters and digits of ASCII (in lower case) and all bytes of other code points make up terms; spaces part them.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
INDEX = "doc_ids array<bigint>, lengths array<bigint>, terms array<int>, sizes array<int>, docs array<int>, times array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(TERM_BYTES).split()


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: values.size])
    return starts, np.diff(np.r_[starts, values.size])


def _segment(ids: list, lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
    """One row of the index: the documents, then each term's list of documents (by number) and occurrences."""
    doc = np.repeat(np.arange(len(ids)), [f.size for f in found])
    entries = np.sort(np.concatenate(found) * SEGMENT + doc)
    starts, times = _runs(entries)
    term, doc = np.divmod(entries[starts], SEGMENT)
    first, sizes = _runs(term)
    columns = zip((ids, lengths, term[first], sizes, doc, times), [pa.int64()] * 2 + [pa.int32()] * 4, strict=True)
    arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, kind)) for c, kind in columns]
    return pa.RecordBatch.from_arrays(arrays, ["doc_ids", "lengths", "terms", "sizes", "docs", "times"])


def _indexed(vocabulary):
    """A function that turns rows of ``doc_id, text`` into segments with the lists of the broadcast ``vocabulary``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        ids, lengths, found, entries = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = terms_of(text)
                if not words:
                    continue
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(np.array([t for t in map(number, words) if t is not None], np.int64))
                entries += found[-1].size
                if len(ids) == SEGMENT or entries > SEGMENT_ENTRIES:
                    yield _segment(ids, lengths, found)
                    ids, lengths, found, entries = [], [], [], 0
        if ids:
            yield _segment(ids, lengths, found)

    return index


class Segment:
    """A row of the index with the value of every list entry, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, documents: int, occurrences: int) -> None:
        self.ids = row["doc_ids"]
        norm = 10 + 90 * row["lengths"] * documents // occurrences
        times, self.docs = row["times"].astype(np.int64), row["docs"]
        term = np.repeat(np.arange(row["terms"].size), row["sizes"])
        self.values = weights[row["terms"]][term] * (10**9 * times // (1000 * times + 8 * norm[self.docs]))
        ends = np.cumsum(row["sizes"])
        self.spans = {t: (i, e - n, e) for i, (t, n, e) in enumerate(zip(row["terms"].tolist(), row["sizes"].tolist(), ends.tolist(), strict=True))}
        # The highest value of every list in each stretch of documents.
        self.stretches = -(-self.ids.size // STRETCH)
        self.tops = np.zeros((row["terms"].size, self.stretches), np.int64)
        stretch = term * self.stretches + self.docs // STRETCH
        starts, _ = _runs(stretch)
        if starts.size:
            self.tops.ravel()[stretch[starts]] = np.maximum.reduceat(self.values, starts)

    def improve(self, terms: list[int], k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, best first) after this segment's documents have been considered for a query."""
        lists = [self.spans[t] for t in terms if t in self.spans]
        summed = np.zeros(self.stretches * STRETCH, np.int64)
        long = []
        for i, start, end in lists:
            if end - start < SHORT * self.ids.size:
                summed[self.docs[start:end]] += self.values[start:end]
            else:
                long.append((i, start, end))
        long.sort(key=lambda one: -int(self.tops[one[0]].max()))
        highest = summed.reshape(-1, STRETCH).max(axis=1) + self.tops[[i for i, *_ in long]].sum(axis=0)
        order = np.argsort(-highest, kind="stable")
        at, some = 0, 4
        while at < order.size:
            # A score of the k-th best one still counts if its document has the smaller id.
            least = int(best[0][-1]) if best[0].size == k else 1
            visited = order[at : at + some]
            visited = visited[highest[visited] >= least]
            if not visited.size:
                break
            docs = (visited[:, None] * STRETCH + np.arange(STRETCH)).ravel()
            score = summed[docs]
            rest = np.repeat(highest[visited] - summed.reshape(-1, STRETCH)[visited].max(axis=1), STRETCH)
            for i, start, end in long:
                hopeful = score + rest >= least
                docs, score, rest = docs[hopeful], score[hopeful], rest[hopeful]
                own = self.docs[start:end]
                place = np.minimum(np.searchsorted(own, docs), own.size - 1)
                score = score + np.where(own[place] == docs, self.values[start:end][place], 0)
                rest = rest - self.tops[i][docs // STRETCH]
            good = score >= least
            scores, ids = np.r_[best[0], score[good]], np.r_[best[1], self.ids[docs[good]]]
            first = np.lexsort((ids, -scores))[:k]
            best = scores[first], ids[first]
            at, some = at + some, 2 * some
        return best


def _searched(plan, k: int):
    """A function that turns segments into the ``k`` best documents of each query among them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, documents, occurrences = plan.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                segment = Segment(row, weights, documents, occurrences)
                best = [segment.improve(terms, k, one) for terms, one in zip(queries, best, strict=True)]
        number = np.repeat(np.arange(len(queries)), [scores.size for scores, _ in best])
        scores, ids = (np.concatenate([one[side] for one in best]) if best else np.zeros(0, np.int64) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return search


def _best_documents(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The result for ``items``, rows of ``item_id`` and ``texts``."""
    spark = documents.sparkSession
    vocabulary: dict[bytes, int] = {}
    queries = [sorted({vocabulary.setdefault(t, len(vocabulary)) for text in item.texts for t in terms_of(text)}) for item in items]
    index = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(_indexed(spark.sparkContext.broadcast(vocabulary)), INDEX).checkpoint()
    total = index.agg(F.sum(F.size("doc_ids")).alias("documents"), F.sum(F.expr("aggregate(lengths, 0L, (s, n) -> s + n)")).alias("occurrences")).first()
    holders = np.zeros(len(vocabulary))
    counts = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("n")).toArrow()
    holders[counts["terms"].to_numpy()] = counts["n"].to_numpy()
    n = total.documents or 0
    weights = np.array([floor(1000 * log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    plan = spark.sparkContext.broadcast((queries, weights, n, total.occurrences or 1))
    found = index.mapInArrow(_searched(plan, k), "query bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "query bigint, item_id bigint")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for every query: ``item_id, rank, doc_id, score``.

    ``documents`` holds ``doc_id, text`` and ``queries`` holds ``item_id, text``, a set that is small
    beside the documents; each pass over the documents answers some :data:`QUERIES_AT_ONCE` of it.
    A rare term weighs more, a further occurrence of it adds less and less, and long documents
    need more of them; all is whole-number arithmetic, so scores don't depend on how the rows
    are spread. Only documents that share a term of some weight with the query are listed, equal
    scores by ascending ``doc_id``. Rows of one ``item_id`` are one query with the terms of all
    their texts. Null and empty texts have no terms; a repeated document row counts each time; no
    documents or no queries give an empty result. Other columns are ignored.
    """
    shared_root(documents.sparkSession)
    items = queries.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.collect_set(F.col("text").cast("binary")).alias("texts"))
    parts = max(1, -(-items.count() // QUERIES_AT_ONCE))
    groups = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect() for part in range(parts)]
    return reduce(DataFrame.unionByName, [_best_documents(documents, group, k) for group in groups])
