"""Repeated stretches, text quality and lexical search against brute force, on small invented rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import lexical_search
from shoplens.llm.lexical_search import search_documents
from shoplens.llm.periodic_runs import find_runs, repeated_stretches, stretch_digests
from shoplens.llm.run_grammar import RunGrammar
from shoplens.llm.text_quality import fit_quality_model, score_quality

# Columns named like the operators' own results and helpers.
SCHEMA = "doc_id bigint, text string, runs int, score double, query int, key map<string, int>"
ODD = [None, "", " \n\t ", "one two", "ab " * 500, "x" * 20000, "Élan ÉLAN 漢字 İx a-b_c", "tie word", "tie word", "word " * 3000 + "end"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, 0.5, 2, {"a": 1}) for i, t in enumerate(texts)], SCHEMA)


def slow_runs(words):
    """All runs by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted([(s, e - s, p) for (s, e), p in found.items()], key=lambda r: (r[0], r[2]))


def repetitive(rng, longest):
    """Made-up words of a small alphabet, often with a stretch that repeats."""
    size = int(rng.integers(0, longest))
    words = rng.integers(1, 2 + rng.integers(1, 6), size)
    if size > 40 and rng.random() < 0.7:
        start = int(rng.integers(0, size))
        period = 1 + (size - start) // int(rng.integers(3, 11))
        places = np.arange(size)
        places[start:] = start + (places[start:] - start) % period
        words = words[places]
    return words


def test_the_grammar_measures_agreement_both_ways():
    rng = np.random.default_rng(5)
    for _ in range(60):
        values = np.r_[0, repetitive(rng, 300), 99]
        grammar = RunGrammar(values)
        a, b = rng.integers(0, values.size, (2, 80))
        a, b = a[a != b], b[a != b]
        for sequence, own in ((values, grammar), (values[::-1], grammar.reversed())):
            want = [next((n for n in range(values.size) if max(x, y) + n >= values.size or sequence[x + n] != sequence[y + n])) for x, y in zip(a, b, strict=True)]
            assert own.agreement(a, b).tolist() == want


def test_runs_equal_those_of_every_period():
    rng = np.random.default_rng(6)
    for _ in range(80):
        texts = [repetitive(rng, 250) for _ in range(4)]
        assert [[tuple(r) for r in found.tolist()] for found in find_runs(texts)] == [slow_runs(t.tolist()) for t in texts]
    assert find_runs([]) == []


def test_repeated_stretches_of_odd_texts(spark):
    texts = [*ODD, "a b c d " * 9 + "end", "start " + "x y " * 20 + "z " * 30]
    found = {r.doc_id: r for r in repeated_stretches(documents(spark, texts)).collect()}
    digests = {r.doc_id: r for r in stretch_digests(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = slow_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        repeats = {w for s, n, p in runs for w in range(s + p, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in repeats)
        assert found[i].collapsed.encode() == left
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        assert tuple(digests[i]) == (i, len(runs), *best, milli, hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest())
    assert stretch_digests(documents(spark, [])).count() == 0


def test_quality_is_learned_from_some_and_told_of_others(spark):
    # Made-up prose, and made-up junk of two kinds: tables and one word over and over.
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("ale", "ino", "ost", "ure", "ai")]

    def text(i):
        some = [draw.choice(words) for _ in range(draw.randrange(20, 60))]
        if i % 3:
            return " ".join(some).capitalize() + "."
        return " | ".join(some) if i % 2 else " ".join([some[0]] * len(some))

    docs = documents(spark, [text(i) for i in range(600)])
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = fit_quality_model(docs, labels.unionByName(labels.limit(3)))
    told = score_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum(r.predicted == (r.doc_id % 3 != 0) for r in told) >= 0.97 * len(told)
    assert score_quality(documents(spark, ODD), model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert score_quality(docs.limit(0), model).count() == 0
    for known, chance in ((labels.limit(0), 0.5), (labels.where("quality = 1"), 1.0), (labels.where("quality = 0"), 0.0)):
        scores = [r.score for r in score_quality(documents(spark, ODD), fit_quality_model(docs, known)).collect()]
        assert scores == pytest.approx([chance] * len(ODD), abs=1e-3)


def slow_search(texts, queries, k):
    """Scores of all documents for all queries, straight from the formula."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(fold))

    bags = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    lengths = {i: sum(bag.values()) for i, bag in bags.items()}
    total, holders = sum(lengths.values()), Counter(t for bag in bags.values() for t in bag)
    result = []
    for item, text in queries:
        scores = []
        for i, bag in bags.items():
            norm = 10 + 90 * lengths[i] * len(bags) // total
            weight = {t: floor(1000 * log((2 * len(bags) + 2) / (2 * holders[t] + 1))) for t in set(terms(text)) & set(bag)}
            scores.append((-sum(w * (10**9 * bag[t] // (1000 * bag[t] + 8 * norm)) for t, w in weight.items()), i))
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return result


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(4)
    words = ["the", "of"] * 30 + [f"w{i}" for i in range(300)] + ["É9", "漢字"]
    texts = [*ODD, *(" ".join(draw.choices(words, k=draw.randrange(1, 80))) for _ in range(1500))]
    queries = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "TIE-word"), (53, "the the of")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id bigint, text string")
    want = slow_search(texts, queries, 10)
    docs = documents(spark, texts)
    assert sorted(tuple(r) for r in search_documents(docs, asked).collect()) == want
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 5)
    assert sorted(tuple(r) for r in search_documents(docs.coalesce(1), asked).collect()) == want
    assert search_documents(docs.limit(0), asked).count() == search_documents(docs, asked.limit(0)).count() == 0
