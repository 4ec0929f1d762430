"""The training-data operators against brute force, on small invented rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import product_search
from shoplens.llm.bpe_codec import encode_and_decode, token_digests
from shoplens.llm.language_id import fit_language_model, identify_languages
from shoplens.llm.license_scan import scan_licenses
from shoplens.llm.line_rules import clean_documents, judge_documents
from shoplens.llm.near_copies import fingerprint, linked_in_buckets, near_copy_groups
from shoplens.llm.product_search import top_products
from shoplens.llm.sharding import stratified_shards
from shoplens.llm.source_mixing import class_plans, mixed_order, mixing_slots, one_period, phases
from shoplens.llm.token_count import count_tokens
from shoplens.llm.toxicity import fit_toxicity_model, score_toxicity

# Columns named like the operators' own results and helpers.
SCHEMA = "doc_id bigint, text string, lang string, source string, slot int, rank int, score double"
MADE_UP = [
    None,
    "",
    " \n\t ",
    "One two three four five.",
    "one two THREE four five.",
    "Special <|endoftext|> text <|startoftext|> it's WE'LL  aaaaaaa",
    "ΟΔΥΣΣΕΥΣ İstanbul é é 漢字 \x1c 12345 !!!",
    "word " * 3000 + "end",
    "x" * 20000,
]


def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 0.5) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", [None, "a", "b"][i % 3]) for i, t in enumerate(MADE_UP)]
    return documents(spark, [*rows, rows[3], rows[3], (None, "One two three four five.", None, "a")])


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def test_tokens_equal_those_of_the_tokenizers_library(odd, none):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte, word = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    texts = [r.text or "" for r in odd.collect()]
    counted = [tuple(r)[1:] for r in count_tokens(odd, byte).collect()]
    want = [len(e.ids) for e in Tokenizer.from_file(byte).encode_batch(texts, add_special_tokens=False)]
    assert counted == [(len(t.encode()), n, n > 512) for t, n in zip(texts, want, strict=True)]
    library = Tokenizer.from_file(word)
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [(r.ids, r.decoded) for r in encode_and_decode(odd, word).collect()] == [
        (i, library.decode(i, skip_special_tokens=False)) for i in ids
    ]
    assert token_digests(odd, word).first().ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert count_tokens(none, byte).count() == token_digests(none, word).count() == 0


def test_shards_are_even_and_match_the_mixture(spark, odd, none):
    many = documents(spark, [(i, f"text {i}", None, "big" if i % 3 else f"s{i % 5}") for i in range(1000)])
    for docs, shards in ((many, 16), (odd, 4)):
        rows = stratified_shards(docs, shards).collect()
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
        slots, mixture = defaultdict(list), defaultdict(lambda: [0] * shards)
        for r in rows:
            slots[r.shard].append(r.slot)
            mixture[r.source][r.shard] += 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(max(n) - min(n) <= 1 + len(mixture) for n in mixture.values())
    assert stratified_shards(none).count() == 0


def test_each_source_stays_within_a_block_of_its_share():
    for parts in ({"a": 5, "b": 3, "c": 1}, {"a": 1}, {"a": 7, "b": 7, "c": 13, "d": 1}):
        period, slots = sum(parts.values()), one_period(parts)
        assert sorted(s for own in slots.values() for s in own) == list(range(period))
        for stream, own in slots.items():
            for t in range(period + 1):
                assert abs(sum(s < t for s in own) - t * parts[stream] / period) < 1
    plan = phases({"a": 100, "b": 7, "c": 1}, {"a": 2, "b": 3, "c": 4})
    assert sum((p["to_block"] - p["from_block"]) for p in plan) == 108


def test_the_mixture_holds_every_row_once(spark, odd, none):
    many = documents(spark, [(i, "t", None, "big" if i % 4 else f"s{i % 3}") for i in range(500)])
    for docs in (many, odd):
        rows = mixing_slots(docs, block_rows=4).select("doc.doc_id", "stream", "block", "slot", "slots").collect()
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
        blocks = {(r.slot, r.stream, r.block) for r in rows}
        assert sorted(s for s, *_ in blocks) == list(range(rows[0].slots))
        assert mixed_order(docs, {"big": 3}).schema == docs.schema
    assert mixed_order(none).count() == 0


def test_shares_hold_with_fewer_blocks_than_parts():
    parts = {"large": 140} | {f"s{i}": 45 for i in range(19)}
    blocks = {"large": 105} | {f"s{i}": 11 for i in range(19)}
    at = {}
    for p in phases(blocks, parts):
        for b in range(p["from_block"], p["to_block"]):
            turn, k = divmod(b - p["from_block"], len(p["slots"]))
            at[p["first_slot"] + turn * p["period"] + p["slots"][k]] = p["stream"]
    assert sorted(at) == list(range(314)) and Counter(at.values()) == blocks
    for t in range(0, 220):  # until the first stream runs out
        seen = Counter(at[s] for s in range(t))
        assert all(abs(seen[s] - t * w / 995) < 1 for s, w in parts.items())


def test_many_sources_advance_side_by_side(spark):
    docs = documents(spark, [(i, "t", None, f"s{i % 200}") for i in range(8000)])
    rows = mixing_slots(docs, block_rows=1).select("doc.source", "slot", "stream").collect()
    assert len({r.stream for r in rows}) == 64
    tenths = Counter((r.slot // 800, r.source) for r in rows)
    assert len(tenths) == 2000 and set(tenths.values()) <= {2, 3, 4, 5, 6}


def test_sources_without_a_stream_stay_near_their_shares(spark):
    sizes = {f"small{i}": 36 for i in range(40)} | {f"large{i}": 900 for i in range(9)} | {"lone": 1}
    names = [name for name, n in sizes.items() for _ in range(n)]
    docs = documents(spark, [(i, "t", None, name) for i, name in enumerate(names)])
    rows = mixing_slots(docs, max_streams=1, block_rows=3).select("doc.source", "stream", "slot", "place").collect()
    assert {r.stream for r in rows} == {"rest"} and len(rows) == len(names)
    source_at = {r.slot: r.source for r in rows}
    assert sorted(source_at) == list(range(40 * 12 + 9 * 300 + 1))
    assert all(source_at[r.slot] == r.source for r in rows)
    whole, seen = sum(n**0.5 for n in sizes.values()), Counter()
    for t in range(500):  # the small sources have 12 blocks each and run out after about 1,000 slots
        seen[source_at[t]] += 1
        assert all(abs(seen[name] - (t + 1) * n**0.5 / whole) < 2 for name, n in sizes.items())


def test_light_classes_are_scheduled_inside_the_rest():
    plans = class_plans({5: (900, 9000.0), 6: (40, 3.0), 7: (10, 1.0)})
    assert [members for members, _ in plans] == [[5], [6, 7]]
    assert sum(p["to_block"] - p["from_block"] for p in plans[0][1] if p["stream"] == "rest") == 50


def test_repeated_lines_go_and_depleted_documents_are_rejected(spark, odd, none):
    own = "this line is only mine and has number {} " + " ".join(f"w{k}" for k in range(20))
    menu = "Home | About us | 2024 | " + " ".join(f"m{k}" for k in range(20))
    rows = [(i, own.format("n" * (i + 1)) + "\n" + menu, None, "host") for i in range(30)] + [(99, menu, None, "host")]
    docs = documents(spark, rows)
    judged = {r.doc_id: r for r in judge_documents(docs, ["doc_id"]).select("doc.doc_id", "kept", "base_failed", "removed_words").collect()}
    assert [i for i, r in judged.items() if not r.kept] == [99] and not judged[99].base_failed
    assert {r.text for r in clean_documents(docs).collect()} == {own.format("n" * (i + 1)) for i in range(30)}
    assert judge_documents(odd).count() == odd.count() and judge_documents(none).count() == 0
    assert clean_documents(docs).schema == docs.schema
    counts = judge_documents(odd).where("doc.doc_id = 7").first()
    assert (counts.n_words, counts.n_repeat_words, counts.kept) == (3001, 3000, False)


def test_a_footer_goes_however_large_its_host_is(spark):
    footer, short = "All offers end on the last day of the month\nPrices include tax and delivery to any address in town", "Thank you"
    rows = [(i, " ".join(f"w{'x' * i}{chr(97 + k)}" for k in range(25)), None, "host") for i in range(400)]
    rows[:12] = [(i, f"{text}\n{footer}\n{short}", *rest) for i, text, *rest in rows[:12]]
    rows.append((400, footer + "\nfour of its own", None, "host"))
    judged = {r.doc_id: r for r in judge_documents(documents(spark, rows), ["doc_id"]).select("doc.doc_id", "kept", "removed_words").collect()}
    assert [judged[i].removed_words for i in (0, 11, 12)] == [20, 20, 0]
    assert [i for i, r in judged.items() if not r.kept] == [400]


def test_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-50, 50, 6).tolist() for i in range(300)}
    vectors |= {i: [9, 9, 9, 0, 0, 0] for i in range(300, 400)}  # one vector held by many
    table = spark.createDataFrame([*vectors.items(), (500, None), (501, [1, None])], "vec_id bigint, vector array<bigint>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(table.where("vec_id % 50 = 0"), table, 5).collect()}
    want = {}
    for q in range(0, 400, 50):
        ranked = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(ranked)}
    assert found == want
    # Cells of many blocks are dealt to several groups.
    monkeypatch.setattr(product_search, "DATA_BLOCK", 4)
    monkeypatch.setattr(product_search, "GROUP_BLOCKS", 2)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(table.where("vec_id % 50 = 0"), table, 5).collect()} == want
    assert top_products(table.limit(0), table.limit(0)).count() == 0


def test_licences_are_told_by_their_sentences(spark, odd, none):
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:\n"
        "1. Redistributions of source code must retain the above copyright notice. \n"
        "2. Redistributions in binary form must reproduce the above copyright notice. \n"
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"."
    )
    docs = documents(spark, [(1, bsd, None, None), (2, "Fine. Released under the MIT License.", None, None), (3, "A licence of my own.", None, None)])
    found = {r.doc_id: (r.licenses, r.unknown_sentences) for r in scan_licenses(docs).collect()}
    assert found == {1: (["BSD-2-Clause"], 0), 2: (["MIT"], 0), 3: ([], 1)}
    assert scan_licenses(odd).where(F.size("licenses") > 0).count() == 0 and scan_licenses(none).count() == 0


def test_standard_notices_with_two_sentences_in_one(spark):
    gnu = (
        "    This program is free software: you can redistribute it and/or modify\n"
        "    it under the terms of the GNU {}General Public License as published by\n"
        "    the Free Software Foundation, either version 3 of the License, or\n"
        "    (at your option) any later version.\n\n"
        "    This program is distributed in the hope that it will be useful,\n"
        "    but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
        "    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n"
        "    GNU {}General Public License for more details.\n"
    )
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License");\n'
        "you may not use this file except in compliance with the License.\n"
        "You may obtain a copy of the License at\n\n"
        "    http://www.apache.org/licenses/LICENSE-2.0\n\n"
        "Unless required by applicable law or agreed to in writing, software\n"
        'distributed under the License is distributed on an "AS IS" BASIS,\n'
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n"
    )
    mpl = (
        "This Source Code Form is subject to the terms of the Mozilla Public\n"
        "License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.\n"
    )
    notices = {
        "GPL-3.0-or-later": gnu.format("", ""),
        "LGPL-3.0-or-later": gnu.format("Lesser ", "Lesser "),
        "AGPL-3.0-or-later": gnu.format("Affero ", "Affero "),
        "Apache-2.0": apache,
        "MPL-2.0": mpl,
    }
    marked = [(name, "".join(mark + line for line in text.splitlines(True))) for name, text in notices.items() for mark in ("", " * ", "# ", "// ")]
    docs = documents(spark, [(i, text, None, None) for i, (_, text) in enumerate(marked)])
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {i: [name] for i, (name, _) in enumerate(marked)}
    lone = scan_licenses(documents(spark, [(1, "/*\n" + "".join(f" * {x}".rstrip() + "\n" for x in apache.split("\n")), None, None)])).first()
    assert lone.licenses == ["Apache-2.0"]
    assert lone.sentence_ids == ["apache-grant", "apache-comply", "apache-copy", "apache-warranty"]


def test_near_copies_equal_brute_force(spark, odd, none):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(500)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(20)]
    texts = [t + f" tail{i}" * (i % 3) for i, t in enumerate(base * 4)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).unionAll(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    rows = [(r.doc_id, fingerprint((r.text or "").encode(), 3) % 2**64) for r in docs.collect()]
    group = {f: {f} for _, f in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group |= dict.fromkeys(merged, merged)
    want = Counter((i, f"{f:016x}", min(j for j, g in rows if g in group[f] and j is not None)) for i, f in rows)
    assert Counter(map(tuple, near_copy_groups(docs).collect())) == want
    assert near_copy_groups(none).count() == 0


def test_different_texts_with_one_id_or_none_all_stay(spark):
    texts = [" ".join(f"{w}{k}" for k in range(50)) for w in ("a", "b", "c", "d")]
    rows = [(None, texts[0], None, None), (None, texts[1], None, None), (7, texts[2], None, None), (7, texts[3], None, None)]
    copies = [(8, texts[2], None, None), rows[0], (9, texts[1], None, None)]
    kept = corpus_pipeline.near_copies(spark, documents(spark, rows + copies), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, (None, 9, 7, 7), strict=True))


def test_linked_fingerprints_within_buckets():
    prints = np.array([0, 7, 15, 255, 2**63, 0xFFFF], np.uint64)
    assert linked_in_buckets(np.zeros(6, np.int64), prints, 3).tolist() == [0, 0, 0, 3, 0, 5]
    assert linked_in_buckets(np.arange(6), prints, 3).tolist() == [0, 1, 2, 3, 4, 5]


def test_held_out_languages_are_recognised(spark, odd, none):
    rng = np.random.default_rng(1)
    letters = {"aa": list("abcde"), "bb": list("vwxyz")}

    def text(lang):
        return " ".join("".join(rng.choice(letters[lang], 5)) for _ in range(12))

    model = fit_language_model(documents(spark, [(i, text(lang), lang, None) for i in range(100) for lang in letters]))
    new = documents(spark, [(i, text("aa" if i % 2 else "bb"), None, None) for i in range(50)])
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") and 0.5 < r.score <= 1 for r in identify_languages(new, model).collect())
    unsure = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd, model).collect()}
    assert unsure[0] == unsure[1] == unsure[2] == ("und", 0.0)
    assert identify_languages(odd, fit_language_model(none)).where("lang_pred = 'und'").count() == odd.count()


def test_only_documents_in_taught_languages_go_on(spark):
    rng = np.random.default_rng(4)
    letters = {"aa": list("abcde"), "bb": list("vwxyz"), "cc": list("klmno")}

    def text(lang):
        return " ".join("".join(rng.choice(letters[lang], 5)) for _ in range(40))

    rows = [(i, text(lang), lang if lang != "cc" else None, None) for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    docs = documents(spark, [*rows, (300, "12345 !!!", None, None)])
    assert {r.doc_id for r in corpus_pipeline.language(spark, docs, "").collect()} == {i for i, _, lang, _ in rows if lang}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.language(spark, unlabelled, "").collect()} == set(range(300))


def test_offending_sentences_are_found_from_document_labels(spark, odd, none):
    rng = np.random.default_rng(2)
    words = [f"{a}{b}ter" for a in "bcdfghjklm" for b in "aeiou"]

    def sentence(bad=False):
        return " ".join([*rng.choice(words, 6), *(["blargh"] if bad else []), *rng.choice(words, 2)]) + "."  # an invented insult

    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        rows.append((i, " ".join(sentence(toxic and k == 2) for k in range(5)), None, None))
    docs = documents(spark, rows)
    model = fit_toxicity_model(docs, docs.where("doc_id < 450").withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int")))
    located = 0
    for r in score_toxicity(docs.where("doc_id >= 450"), model).collect():
        assert r.predicted == (r.doc_id % 3 == 0)
        found = [rows[r.doc_id][1][s.start : s.end] for s in r.sentences]
        assert all("blargh" in s for s in found) and len(found) <= r.predicted
        located += len(found)
    assert located >= 45  # of 50
    assert score_toxicity(odd, fit_toxicity_model(none, none.withColumn("toxic", F.lit(1)))).where("score BETWEEN 0 AND 1").count() == odd.count()
