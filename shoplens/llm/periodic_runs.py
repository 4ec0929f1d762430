"""Finding stretches of a text that repeat the same words over and over.

A run is a stretch with a period: every word equals the one a period before it. A run of
three periods holds, whatever its place, a multiple ``i`` of its period ``p`` within its first
period, so looking at the places ``0, p, 2p, ...`` for every ``p`` finds a pair ``i, i + p``
inside each run at a cost of ``n log n``. How far the words from both places agree, to the
right and to the left, then gives the run's exact ends; a grammar of the words tells it (see
:mod:`shoplens.llm.run_grammar`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.char_grams import in_portions
from shoplens.llm.run_grammar import RunGrammar

#: A run is at least so many words and so many periods long.
LEAST_WORDS = 24
LEAST_PERIODS = 3


def _grid_pairs(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i`` and periods ``p`` that a run may have: some words from ``i`` on equal those ``p`` later.

    ``words`` holds the texts end to end, the longest first; text ``k`` has ``sizes[k]`` words and ends at ``ends[k]``.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in range(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * p)
        long_enough = np.searchsorted(-sizes, -least, side="right")
        if not long_enough:
            break
        end = int(ends[long_enough - 1])
        at = np.flatnonzero(words[: end - p : p] == words[p:end:p]) * p
        # The first place of the grid in a run leaves at least this many words that have an equal one a period later.
        for further in sorted({(least - 2 * p) * part // 4 for part in (1, 2, 3, 4)} - {0}):
            at = at[at + p + further < end]
            at = at[words[at + further] == words[at + further + p]]
        places.append(at)
        periods.append(np.full(at.size, p))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as whole numbers that stand for its words: rows of start, length and period.

    Runs are as long as they can be, have their smallest period and are sorted by start, then period.
    """
    none = [np.zeros((0, 3), np.int64)] * len(texts)
    if not texts:
        return none
    order = sorted(range(len(texts)), key=lambda k: -texts[k].size)
    sizes = np.array([texts[k].size for k in order])
    # Every text has a mark of its own before it, and the last one also behind it.
    marks = np.arange(len(texts) + 1) + 1 + max((int(t.max(initial=0)) for t in texts))
    words = np.concatenate([part for k, mark in zip(order, marks, strict=False) for part in ([mark], texts[k])] + [marks[-1:]])
    begins = np.cumsum(sizes + 1) - sizes
    places, periods = _grid_pairs(words, begins + sizes, sizes)
    text = np.searchsorted(begins, places, side="right") - 1
    within = places + periods < begins[text] + sizes[text]
    places, periods, text = places[within], periods[within], text[within]
    if not places.size:
        return none
    # Only the texts with such pairs need a grammar.
    some, text = np.unique(text, return_inverse=True)
    kept = np.concatenate([words[begins[k] - 1 : begins[k] + sizes[k]] for k in some] + [marks[-1:]])
    new_begins = np.cumsum(sizes[some] + 1) - sizes[some]
    places = places - begins[some][text] + new_begins[text]
    grammar = RunGrammar(kept)
    right = grammar.agreement(places, places + periods)
    left = grammar.reversed().agreement(kept.size - places, kept.size - places - periods)
    start, length = places - left, left + periods + right
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    found = np.stack([text, start - new_begins[text], length, periods])[:, long_enough]
    # A stretch also has the multiples of its period; the smallest comes first here.
    found = found[:, np.lexsort(found[[3, 2, 1, 0]])]
    first = np.r_[True, (found[:3, 1:] != found[:3, :-1]).any(axis=0)][: found.shape[1]]
    found = found[:, first]
    found = found[:, np.lexsort(found[[3, 1, 0]])]
    result = list(none)
    bounds = np.searchsorted(found[0], np.arange(some.size + 1))
    for i, k in enumerate(some):
        result[order[k]] = found[1:, bounds[i] : bounds[i + 1]].T
    return result


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run repeats."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)) if len(runs) else b" ".join(words)


def _examined(texts: list[bytes | None]) -> Iterator[tuple[list[dict], str]]:
    for portion in in_portions(texts):
        # Splitting bytes parts them at exactly the six ASCII white-space characters.
        words = [(t or b"").split() for t in portion]
        codes = pa.array([w for of_text in words for w in of_text], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        runs = find_runs(np.split(codes, np.cumsum([len(w) for w in words])[:-1]))
        for of_text, found in zip(words, runs, strict=True):
            yield [{"start": s, "length": n, "period": p} for s, n, p in found.tolist()], _collapsed(of_text, found).decode()


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """Every run of repeated words in every whole text: ``doc_id, runs, collapsed``.

    A run is a stretch of at least 24 words and three periods that cannot be longer on either
    side. ``runs`` lists each one's ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words, by start, then period. ``collapsed`` is the text with single spaces
    and without the words that a run holds after its first period. Words are what ASCII white
    space parts. Null and empty texts have no runs and collapse to an empty text. Only
    ``doc_id`` and ``text`` are read; repeated rows are examined one by one, and an empty
    table gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def examine(texts: pa.Array) -> pa.Array:
        found = list(_examined(texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array([r for r, _ in found], pa.list_(run)), pa.array([t for _, t in found], pa.string())], ["runs", "collapsed"])

    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return documents.select("doc_id", F.arrow_udf(examine, kind)(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def stretch_digests(documents: DataFrame) -> DataFrame:
    """The most repetitive run of every text, and digests of all its runs and of what is left without their repeats.

    Returns ``doc_id, n_runs``; ``start, length, period`` and ``exponent_milli`` (thousandths of
    length by period, rounded down) of the run with the most periods, of equal ones the first
    with the smallest period, or nulls; ``runs_sha256`` over the lines ``start,length,period`` of all
    runs and ``collapsed_sha256``. See :func:`repeated_stretches` for runs and odd texts.
    """
    by_periods = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (
        repeated_stretches(documents)
        .withColumn("most", F.array_max(by_periods)["run"])
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
            F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
