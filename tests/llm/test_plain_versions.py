"""Shards, text measures and near-copies against plain Python versions that share no code with them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from shoplens.llm.line_rules import judge_documents
from shoplens.llm.near_copies import near_copy_groups
from shoplens.llm.sharding import stratified_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, loops, repeated lines, near and exact copies, and odd ones."""
    draw = random.Random(8)
    words = ["The", "of", "é#1", "漢字", "a|b", "X", *(f"w{i}" for i in range(60))]
    made = ["\n".join(" ".join(draw.choices(words, k=draw.randrange(0, 12))) for _ in range(draw.randrange(1, 12))) for _ in range(250)]
    made += ["same few words again and more " * 7, "line one here\n" * 5 + " \t\n\n", *made[:9], *(t + " more" for t in made[9:40])]
    return [*made, None, "", "  \n ", "one", "one two", "\x0b\x0c\r x \x1c y \x85 z"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")


def test_text_measures(spark, texts):
    got = {r.doc.doc_id: r for r in judge_documents(documents(spark, texts), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_shards_carry_sizes_and_checksums(spark, texts):
    rows = stratified_shards(documents(spark, texts), 7).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    shards = Counter(r.shard for r in rows)
    assert max(shards.values()) - min(shards.values()) <= 1 and set(shards) == set(range(7))
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in shards.items() for k in range(n)}
    for source in ("s0", "s1", "s2"):
        own = Counter(r.shard for r in rows if r.source == source)
        assert max(own[s] for s in range(7)) - min(own[s] for s in range(7)) <= 4


def majority(text):
    """The fingerprint, bit by bit."""
    words = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(spark, texts):
    prints = [majority(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # until nothing changes
        before = list(group)
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copy_groups(documents(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 20
