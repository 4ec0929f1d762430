"""Telling good documents from junk by a linear model on the n-grams that they hold.

The features of a text are the one- and two-word runs it holds, and runs of up to four word
forms: what kinds of characters a word has, how it starts and ends, and whether it repeats
the word before it, whatever the word says. Each counts as present or not, scaled by how much
more often good texts hold it than bad ones: the logarithm of its ratio in naive Bayes. A
linear support vector machine on these scaled features, fitted by dual coordinate descent,
then weighs them against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.char_grams import SPACE, LetterRun, in_portions
from shoplens.llm.labelled_texts import labelled_sample

BITS = 18
#: Longest runs of words, and of word forms.
WORDS, FORMS = 2, 4
#: Added to every count of texts that hold a feature.
SMOOTHING = 1.0
#: Part of the weights that is evened out over all features, as naive Bayes alone would have it.
EVENED = 0.25


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def _present(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The bins of all features that each text holds, each once."""
    powers = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
    for portion in in_portions(texts):
        run = LetterRun(portion)
        codes, letter = run.codes, run.letters != SPACE
        white = (codes == 32) | (codes >= 9) & (codes <= 13)
        edges = np.flatnonzero(np.diff(white)) + 1
        starts, ends = edges[::2], edges[1::2]
        if not starts.size:
            yield from (np.zeros(0, np.int64) for _ in portion)
            continue

        def of_words(values: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
            return np.add.reduceat(values, edges)[::2]

        places = np.arange(codes.size) - np.repeat(np.r_[0, edges], np.diff(np.r_[0, edges, codes.size]))
        said = _mixed(of_words(np.where(letter, run.letters, codes).astype(np.uint64) * powers[places % 64]))
        capital = letter & (codes != run.letters)
        kinds = [of_words(k.astype(np.int64)) > 0 for k in (letter & ~capital, capital, (codes >= 48) & (codes < 58), ~letter & ~white)]
        text = np.searchsorted(run.starts, starts, side="right") - 1
        repeats = np.r_[False, (said[1:] == said[:-1]) & (text[1:] == text[:-1])]
        last = np.where(letter[ends - 1], 0, codes[ends - 1])
        form = sum(k.astype(np.uint64) << np.uint64(i) for i, k in enumerate([*kinds, capital[starts], repeats])) | last.astype(np.uint64) << np.uint64(8)
        grams = []
        for of_word, longest, salt in ((said, WORDS, 1), (_mixed(form + np.uint64(1)), FORMS, 2)):
            joined = np.full(of_word.size, salt, np.uint64)
            for n in range(longest):
                joined = _mixed(joined[: of_word.size - n] * np.uint64(0x9E3779B97F4A7C15) + of_word[n:])
                inside = text[n:] == text[: text.size - n]
                grams.append((text[: text.size - n][inside] << BITS) + (joined[inside] >> np.uint64(64 - BITS)).astype(np.int64))
        held = np.sort(np.concatenate(grams))
        once = held[np.r_[True, held[1:] != held[:-1]]]
        yield from np.split(once & 2**BITS - 1, np.searchsorted(once >> BITS, np.arange(1, len(portion))))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = pa.array(list(_present(batch.column(2).to_pylist())), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bins], ["key", "label", "bins"])


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, *, cost: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Weights of least squared hinge loss, by dual coordinate descent.

    ``rows`` are (features, values) and ``signs`` their classes, 1 or -1; both classes weigh the same.
    """
    weights, dual = np.zeros(size), np.zeros(len(rows))
    costs = cost * np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * len(rows)
    bends = 0.5 / costs
    norms = np.array([values @ values for _, values in rows]) + bends
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            slope = signs[i] * (weights[features] @ values) - 1 + bends[i] * dual[i]
            moved = max(dual[i] - slope / norms[i], 0.0) - dual[i]
            if moved:
                dual[i] += moved
                weights[features] += moved * signs[i] * values
    return weights


def fit_chances(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into chances of being good, by Newton steps on weighted rows."""
    # Targets stay a little away from 0 and 1, so that separable classes get a finite slope.
    goal = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.array([1.0, 0.0])
    x = np.stack([margins, np.ones(margins.size)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - goal)) + 1e-3 * (at - [1, 0])
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(max(at[0], 0.0)), float(at[1])


@dataclass(frozen=True)
class QualityModel:
    """Naive Bayes ratio and weight per feature bin, and how a margin becomes a chance."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, bins: np.ndarray) -> float:
        scaled = self.ratios[bins]
        return float(scaled @ self.weights[bins] / max(1e-9, np.sqrt(scaled @ scaled))) + float(self.weights[-1])

    def judge(self, texts: list[bytes | None]) -> Iterator[float]:
        """Each text's chance of being good."""
        for bins in _present(texts):
            yield float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(bins) + self.offset, -500, 500))))


def fit_quality_model(documents: DataFrame, labels: DataFrame, *, sample_documents: int = 8000) -> QualityModel:
    """Learn from the texts in ``documents`` that ``labels`` (``doc_id, quality``) marks 0 or 1.

    The model is fitted on about ``sample_documents`` whole texts, half of them bad if there are
    as many, chosen by a hash of the id; at most twice that number reaches the driver program.
    With one class alone every text gets that class, and without any label a chance of one half.
    """
    sampled, counts = labelled_sample(documents, labels, "quality", dict.fromkeys((0, 1), sample_documents / 2))
    table = sampled.mapInArrow(_bags, "key bigint, label int, bins array<int>").toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    label = table["label"].to_numpy()
    sizes = np.bincount(label, minlength=2)
    if not sizes.all():
        return QualityModel(np.zeros(2**BITS), np.zeros(2**BITS + 1), 0.0, 10.0 * float(np.sign(sizes[1] - sizes[0])))
    bags = [b.values.to_numpy() for b in table["bins"]]
    aside = np.arange(label.size) % 4 == 0
    held = np.zeros((2, 2**BITS))
    for i in np.flatnonzero(~aside):
        held[label[i], bags[i]] += 1
    shares = (held + SMOOTHING) / (np.bincount(label[~aside], minlength=2) + 2 * SMOOTHING)[:, None]
    ratios = np.where(held.any(axis=0), np.log(shares[1] / shares[0]), 0.0)

    def scaled(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = ratios[bins]
        return np.r_[bins, 2**BITS], np.r_[values / max(1e-9, np.sqrt(values @ values)), 1.0]

    aside = np.arange(label.size) % 4 == 0
    kept = np.flatnonzero(~aside)
    weights = fit_hinge([scaled(bags[i]) for i in kept], np.where(label[kept] == 1, 1, -1), 2**BITS + 1)
    usual = np.abs(weights[:-1][weights[:-1] != 0]).mean() if weights[:-1].any() else 0.0
    weights[:-1] = (1 - EVENED) * weights[:-1] + EVENED * usual
    model = QualityModel(ratios, weights, 1.0, 0.0)
    tried = np.flatnonzero(aside)
    margins, good_ones = np.array([model.margin(bags[i]) for i in tried]), label[tried] == 1
    # The sample holds more bad texts than the labelled rows do; its chances must not.
    weight = np.where(good_ones, counts[1] / sizes[1], counts[0] / sizes[0])
    slope, offset = fit_chances(margins, good_ones, weight / weight.mean())
    return QualityModel(ratios, weights, slope, offset)


def score_quality(documents: DataFrame, model: QualityModel, *, threshold: float = 0.7) -> DataFrame:
    """Quality of every whole text: ``doc_id, score, predicted``.

    ``score`` is the chance that the text is good and ``predicted`` is 1 from ``threshold`` on.
    Null and empty texts hold no features and get the score of that. Only ``doc_id`` and
    ``text`` are read; repeated rows are scored one by one, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.judge(texts.to_pylist())), pa.float64())

    scored = documents.select("doc_id", F.arrow_udf(judge, "double")(F.col("text").cast("binary")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
