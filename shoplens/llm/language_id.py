"""Which language a text is in, by sparse logistic regression on character n-grams.

Features are the shares of a text's hashed 1- to 3-letter runs, weighted by their
inverse document frequency. Document frequencies are counted over all labelled
documents on the cluster. The weights are then fitted on a bounded sample, with
follow-the-regularised-leader steps under an elastic-net penalty that leaves most of
them zero, and a temperature fitted on a part kept aside turns the scores into
probabilities that mean what they say.

Those probabilities only choose among the languages taught: a text in another one often gets
a chance near 1 as well. Whether a text is in a taught language at all is told by how usual
its three-letter runs are in the language that they fit best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.char_grams import SPACE, LetterRun, in_portions

BITS = 16
SIZES = (1, 2, 3)
#: Feature values of a text sum to about this before the document frequencies weigh in.
SCALE = 20.0
UNKNOWN = "und"
#: A text is in no taught language if its three-letter runs are, in the geometric mean, rarer by more than this
#: factor (as a natural logarithm) than those of the usual text in the language that they fit best.
STRANGENESS = 3.0
#: Texts of a language that must be kept aside before it gets a limit.
LEAST_ASIDE = 5


def _document_bins(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The bins of all n-grams of each text, repeats included."""
    for portion in in_portions(texts):
        run = LetterRun(portion)
        grams = np.stack([run.grams(n, BITS) for n in SIZES])
        for a, b in zip(run.starts, run.ends, strict=True):
            yield grams[:, a - 1 : b].ravel()


def _letter_runs(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The bins of the three-letter runs around each letter of every text."""
    for portion in in_portions(texts):
        run = LetterRun(portion)
        grams = run.grams(3, BITS)
        for a, b in zip(run.starts, run.ends, strict=True):
            yield grams[a - 1 : b - 1][run.letters[a:b] != SPACE]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = np.zeros(2**BITS, np.int64), np.zeros(2**BITS, bool)
    for batch in batches:
        for bins in _document_bins(batch.column(0).to_pylist()):
            seen[bins] = True
            total[seen] += 1
            seen[bins] = False
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bin", "documents"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its bins and their shares, and the same for its three-letter runs alone."""
    for batch in batches:
        columns = []
        for bins_of in (_document_bins, _letter_runs):
            bins, shares = [], []
            for of_text in bins_of(batch.column(2).to_pylist()):
                found, times = np.unique(of_text, return_counts=True)
                bins.append(found)
                shares.append((times / max(1, of_text.size)).astype(np.float32))
            columns += [pa.array(bins, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["key", "lang", "bins", "shares", "runs", "run_shares"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    languages: int,
    *,
    rate: float = 0.5,
    l1: float = 0.002,
    l2: float = 0.0005,
    rounds: int = 4,
) -> np.ndarray:
    """Multinomial weights by follow-the-regularised-leader with an elastic-net penalty.

    ``rows`` are (bins, values, language index); the result has a row per bin and a column per language.
    """
    z, squares = np.zeros((2**BITS, languages)), np.zeros((2**BITS, languages))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1.0 + np.sqrt(squares)) / rate + l2)

    for _ in range(rounds):
        for bins, values, lang in rows:
            z_here, squares_here = z[bins], squares[bins]
            w = weights(z_here, squares_here)
            error = _softmax(values @ w)
            error[lang] -= 1
            slope = values[:, None] * error
            more = squares_here + slope**2
            z[bins] = z_here + slope - (np.sqrt(more) - np.sqrt(squares_here)) / rate * w
            squares[bins] = more
    return weights(z, squares)


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of ``scores`` that makes their softmax likeliest for ``truth``."""

    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(truth.size), truth] + 1e-12).mean()

    return min(np.geomspace(0.05, 20, 121), key=loss) if truth.size else 1.0


def fit_usage(rows: list[tuple[np.ndarray, np.ndarray, int]], aside: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> tuple[np.ndarray, np.ndarray]:
    """How usual each three-letter run is per language (logarithms), and the least mean that a text must reach.

    ``rows`` and ``aside`` are (bins, shares, language index). A language with fewer than
    :data:`LEAST_ASIDE` texts in ``aside`` has no limit.
    """
    usage, texts = np.zeros((2**BITS, languages)), np.zeros(languages)
    for bins, shares, lang in rows:
        usage[bins, lang] += shares
        texts[lang] += 1
    usage = np.log(0.999 * usage / np.maximum(texts, 1) + 0.001 / 2**BITS).astype(np.float32)
    fits: list[list[float]] = [[] for _ in range(languages)]
    for bins, shares, lang in aside:
        if bins.size:
            fits[lang].append(float(shares @ usage[bins, lang]))
    return usage, np.array([np.median(f) - STRANGENESS if len(f) >= LEAST_ASIDE else -np.inf for f in fits])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their weight per bin (document frequencies and temperature included), and the results of :func:`fit_usage`."""

    languages: list[str]
    weights: np.ndarray
    usage: np.ndarray
    limits: np.ndarray

    def covers(self, texts: list[bytes | None]) -> Iterator[bool]:
        """Whether each text is in one of the languages; without any, whether it holds a letter."""
        for runs in _letter_runs(texts):
            fit = self.usage[runs].mean(axis=0) if runs.size else None
            yield fit is not None and bool(fit.max() >= self.limits[fit.argmax()])

    def predict(self, texts: list[bytes | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 where there is no letter."""
        for portion in in_portions(texts):
            run = LetterRun(portion)
            # Places before each text's first letter and after its last one take no part.
            spans = np.stack([run.starts - 1, run.ends], axis=1).ravel()
            summed = np.zeros((len(portion), len(self.languages)))
            for n in SIZES:
                summed += np.add.reduceat(self.weights[run.grams(n, BITS)], spans)[::2]
            grams = (run.ends - run.starts + 1) * len(SIZES)
            chances = _softmax(summed * (SCALE / grams)[:, None])
            letters = np.add.reduceat(run.letters != SPACE, spans, dtype=np.int64)[::2]
            for chance, some in zip(chances, letters, strict=True):
                best = int(chance.argmax())
                yield (self.languages[best], float(chance[best])) if some else (UNKNOWN, 0.0)


def _learned(languages: list[str], rarity: np.ndarray):
    """A function that turns the features of all sampled texts into one row: the weights, usage and limits of a model."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found).sort_by([("key", "ascending"), ("lang", "ascending")])
        index = {lang: i for i, lang in enumerate(languages)}
        examples = [
            (b := bins.values.to_numpy(), shares.values.to_numpy() * rarity[b] * SCALE, index[lang.as_py()])
            for lang, bins, shares in zip(table["lang"], table["bins"], table["shares"], strict=True)
        ]
        aside = examples[::5] if len(examples) >= 50 else []
        weights = fit_weights([e for i, e in enumerate(examples) if i % 5 or not aside], len(languages))
        scores = np.array([values @ weights[bins] for bins, values, _ in aside]).reshape(-1, len(languages))
        temperature = fit_temperature(scores, np.array([lang for *_, lang in aside], np.int64))
        runs = [
            (bins.values.to_numpy(), shares.values.to_numpy(), index[lang.as_py()])
            for lang, bins, shares in zip(table["lang"], table["runs"], table["run_shares"], strict=True)
        ]
        usage, limits = fit_usage([r for i, r in enumerate(runs) if i % 5 or not aside], runs[::5] if aside else [], len(languages))
        parts = (weights * rarity[:, None] / temperature, usage.astype(np.float32), limits)
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["weights", "usage", "limits"])

    return learn


def fit_language_model(labelled: DataFrame, *, sample_documents: int = 4000) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``); rows without text or language are left out.

    Document frequencies cover every labelled row. The weights are fitted on a sample of
    about ``sample_documents`` whole texts, spread evenly over the languages and chosen by
    a hash of the id; at most twice that number reaches the driver program.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        F.xxhash64("doc_id").alias("key"), "lang", F.col("text").cast("binary").alias("text")
    )
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    taught_none = LanguageModel([UNKNOWN], np.zeros((2**BITS, 1)), np.zeros((2**BITS, 1)), np.array([-np.inf]))
    if not languages:
        return taught_none
    frequencies = np.zeros(2**BITS)
    counted = rows.select("text").mapInArrow(_document_frequencies, "bin bigint, documents bigint").groupBy("bin").agg(F.sum("documents").alias("n")).toArrow()
    frequencies[counted["bin"].to_numpy()] = counted["n"].to_numpy()
    rarity = np.log((1 + sum(counts.values())) / (1 + frequencies)) + 0.1

    share = F.element_at(
        F.create_map(*(F.lit(x) for lang in languages for x in (lang, sample_documents / len(languages) / counts[lang]))),
        F.col("lang"),
    )
    sampled = rows.where(F.pmod("key", F.lit(2**20)) < share * 2**20).limit(2 * sample_documents)
    # The limit leaves one partition, so one task learns from the whole sample and only the model comes back.
    features = sampled.mapInArrow(_features, "key bigint, lang string, bins array<int>, shares array<float>, runs array<int>, run_shares array<float>")
    learned = features.mapInArrow(_learned(languages, rarity), "weights binary, usage binary, limits binary").first()
    if learned is None:
        return taught_none
    weights, usage, limits = (np.frombuffer(part, kind) for part, kind in zip(learned, (np.float64, np.float32, np.float64), strict=True))
    return LanguageModel(languages, weights.reshape(-1, len(languages)), usage.reshape(-1, len(languages)), limits)


def predicted_language(documents: DataFrame, model: LanguageModel, text: str = "text"):
    """A column of ``lang_pred, score`` for the whole text in column ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = list(shared.value.predict(texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            ["lang_pred", "score"],
        )

    return F.arrow_udf(predict, "struct<lang_pred: string, score: double>")(F.col(text).cast("binary"))


def in_taught_language(documents: DataFrame, model: LanguageModel, text: str = "text"):
    """A column that is true where the whole text in column ``text`` is in a language of ``model``.

    A model without languages lets every text pass that holds a letter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.covers(texts.to_pylist())), pa.bool_())

    return F.arrow_udf(judge, "boolean")(F.col(text).cast("binary"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the calibrated probability of ``lang_pred``. Texts that are null or hold
    no letter are ``und`` with score 0; so is everything under a model without languages.
    Only ``doc_id`` and ``text`` are read; repeated rows are judged one by one, and an
    empty table gives an empty result.
    """
    return documents.select("doc_id", predicted_language(documents, model).alias("found")).select(
        "doc_id", "found.lang_pred", "found.score"
    )
