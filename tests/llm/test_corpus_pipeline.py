"""All stages in a row, on invented documents with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm.source_mixing import mixing_slots


def test_all_stages_keep_the_order_of_the_mixture(spark, scratch, monkeypatch):
    draw = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo")]
    rows = [(i, " ".join(draw.choices(words, k=60)), "xx", ["big", "big", "a", "b"][i % 4], {"k": i}) for i in range(900)]
    rows += [(900, None, None, None, None), (901, "", "xx", "a", {}), rows[5], (902, rows[6][1], "xx", "b", {"k": 6})]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, file map<string, int>")
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen = {}

    def watched(name, stage):
        def call(*args):
            seen[name] = args[1]
            return stage(*args)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    done = corpus_pipeline.run(spark, scratch).orderBy("file", "row").collect()
    assert {r.doc_id for r in done} == set(range(900)) and len(done) == 900
    mixed = mixing_slots(seen["mixture"]).orderBy("slot", "place").select("doc.doc_id").collect()
    assert [r.doc_id for r in done] == [r.doc_id for r in mixed]
    assert {r.lang_pred for r in done} == {"xx"}
    texts = {i: t for i, t, *_ in rows}
    assert all(r.decoded.replace(" ", "") and r.ids for r in done) and texts[done[0].doc_id]
    none = seen["tokens"].where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, scratch).count() == 0
