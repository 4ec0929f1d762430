"""Finding toxic documents, and the sentences that make them so, from document labels alone.

Labels say whether a document is toxic, not where. Each sentence gets its own
probability, and the document's is their noisy-or: the chance that at least one
sentence offends. Fitting that combined chance to the labels teaches the sentence
scores which sentences to blame. A sentence is described by its hashed words and their
first letters, so that inflected forms and compounds of a word count with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.char_grams import LetterRun, in_portions
from shoplens.llm.labelled_texts import labelled_sample

BITS = 18
PREFIX = 4
#: Training texts that must hold a feature.
SEEN_IN = 4
#: Sentences end at these characters.
SENTENCE_ENDS = np.array([ord(c) for c in ".!?\n。！？"], np.uint32)


def _sentences(run: LetterRun) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sentences of all texts in ``run``: start, text, number of features; and the features, sentence by sentence.

    Every text has at least one sentence, if only an empty one.
    """
    ends = np.flatnonzero(np.isin(run.codes, SENTENCE_ENDS)) + 1
    text = np.searchsorted(run.starts, ends, side="right") - 1
    inside = (text >= 0) & (ends < run.ends[text])
    starts = np.concatenate([run.starts, ends[inside]])
    order = np.argsort(starts, kind="stable")
    starts, text = starts[order], np.concatenate([np.arange(run.starts.size), text[inside]])[order]
    at, bins = run.words(PREFIX, BITS)
    sentence = np.searchsorted(starts, at, side="right") - 1
    once = np.unique((sentence[:, None] << BITS | bins).ravel())  # a repeated word counts once
    return starts, text, np.bincount(once >> BITS, minlength=starts.size), once & 2**BITS - 1


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``, the runs being ``sizes`` long; empty runs sum to zero."""
    out = np.zeros(sizes.size)
    full = np.flatnonzero(sizes)
    if full.size:
        out[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full])
    return out


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per feature bin and the score of a sentence without words."""

    weights: np.ndarray
    base: float

    def judge(self, texts: list[bytes | None], threshold: float) -> Iterator[tuple[float, list[dict]]]:
        """Each text's probability and its sentences at or over ``threshold``."""
        for portion in in_portions(texts):
            run = LetterRun(portion)
            starts, text, sizes, bins = _sentences(run)
            ends = np.minimum(np.r_[starts[1:], run.codes.size], run.ends[text])
            strain = _softplus(self.base + _sums(self.weights[bins], sizes))
            chance = -np.expm1(-np.bincount(text, strain, len(portion)))
            found: dict[int, list[dict]] = {}
            for i in np.flatnonzero(-np.expm1(-strain) >= threshold):
                at = run.starts[text[i]]
                span = {"start": int(starts[i] - at), "end": int(ends[i] - at), "score": float(-np.expm1(-strain[i]))}
                found.setdefault(int(text[i]), []).append(span)
            yield from ((float(min(max(p, 0.0), 1.0)), found.get(i, [])) for i, p in enumerate(chance))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as the features of its sentences, end to end, and the sentences' lengths."""
    for batch in batches:
        bins, lengths = [], []
        for portion in in_portions(batch.column(2).to_pylist()):
            _, text, sizes, found = _sentences(LetterRun(portion))
            first = np.searchsorted(text, np.arange(len(portion) + 1))
            feature = np.r_[0, np.cumsum(sizes)]
            for a, b in zip(first[:-1], first[1:], strict=True):
                bins.append(found[feature[a] : feature[b]])
                lengths.append(sizes[a:b])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(bins, pa.list_(pa.int32())), pa.array(lengths, pa.list_(pa.int32()))],
            ["key", "toxic", "bins", "lengths"],
        )


def fit_noisy_or(
    bags: list[tuple[np.ndarray, np.ndarray, int]], *, rate: float = 0.1, l1: float = 1e-4, rounds: int = 40, step: int = 64
) -> ToxicityModel:
    """Weights that make the noisy-or of the sentences fit the label of each bag (bins, sentence lengths, label).

    A feature needs :data:`SEEN_IN` bags to get a weight: one that only a few texts hold says nothing of others.
    """
    common = np.zeros(2**BITS, np.int64)
    for bins, _, _ in bags:
        common[np.unique(bins)] += 1
    common = common >= SEEN_IN
    place, known = np.cumsum(common) - 1, [common[bins] for bins, _, _ in bags]
    bags = [(place[b[k]], _sums(k.astype(float), n).astype(np.int64), y) for (b, n, y), k in zip(bags, known, strict=True)]
    size = int(common.sum())
    weights, squares = np.zeros(size), np.full(size, 1e-4)
    base, base_squares = -5.0, 1e-4
    order = np.random.default_rng(7)
    for _ in range(rounds):
        shuffled = order.permutation(len(bags))
        for at in range(0, len(bags), step):
            some = [bags[i] for i in shuffled[at : at + step]]
            bins = np.concatenate([b for b, _, _ in some])
            lengths = np.concatenate([n for _, n, _ in some])
            label = np.array([y for *_, y in some])
            bag = np.repeat(np.arange(len(some)), [n.size for _, n, _ in some])
            z = base + _sums(weights[bins], lengths)
            total = np.bincount(bag, _softplus(z))
            # Slope of the loss by the total: 1 for a clean bag, -p/(1-p) turned around for a toxic one.
            pull = np.where(label == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
            slope = pull[bag] * np.exp(-_softplus(-z))
            by_bin = np.bincount(bins, np.repeat(slope, lengths), size) / len(some)
            squares += by_bin**2
            pace = rate / np.sqrt(squares)
            weights = weights - pace * by_bin
            weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * l1, 0)
            base_squares += (slope.sum() / len(some)) ** 2
            base -= rate * slope.sum() / len(some) / base_squares**0.5
    learned = np.zeros(2**BITS)
    learned[common] = weights
    return ToxicityModel(learned, float(base))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, *, sample_documents: int = 6000) -> ToxicityModel:
    """Learn from the texts in ``documents`` that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    The model is fitted on at most about ``sample_documents`` whole texts, a third of them
    toxic if there are as many, chosen by a hash of the id; never more than twice that
    number reaches the driver program. Without any labelled text every text scores near 0.
    """
    sampled, _ = labelled_sample(documents, labels, "toxic", {0: sample_documents * 2 / 3, 1: sample_documents / 3})
    table = sampled.mapInArrow(_bags, "key bigint, toxic int, bins array<int>, lengths array<int>").toArrow()
    table = table.sort_by([("key", "ascending"), ("toxic", "ascending")])
    return fit_noisy_or(
        [
            (bins.values.to_numpy(), lengths.values.to_numpy(), toxic.as_py())
            for toxic, bins, lengths in zip(table["toxic"], table["bins"], table["lengths"], strict=True)
        ]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every whole text: ``doc_id, score, predicted, sentences``.

    ``score`` is the probability that at least one sentence offends and ``predicted`` is 1
    from ``threshold`` on. ``sentences`` lists the offending ones as ``start`` and ``end``
    in characters with their own ``score``; a text can be toxic through many doubtful
    sentences and then lists none. Null and empty texts get the score of a sentence
    without words. Only ``doc_id`` and ``text`` are read; repeated rows are scored one by
    one, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def judge(texts: pa.Array) -> pa.Array:
        found = list(shared.value.judge(texts.to_pylist(), threshold))
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.float64()), pa.array([x for _, x in found], pa.list_(span))],
            ["score", "sentences"],
        )

    kind = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
    judged = documents.select("doc_id", F.arrow_udf(judge, kind)(F.col("text").cast("binary")).alias("found"))
    return judged.select(
        "doc_id", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.sentences"
    )
