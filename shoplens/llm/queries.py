"""The operators applied to a folder of tables: each function takes the session and the folder.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe_codec import token_digests
from shoplens.llm.columns import held_out_fold
from shoplens.llm.language_id import fit_language_model, identify_languages
from shoplens.llm.lexical_search import search_documents
from shoplens.llm.license_scan import scan_licenses
from shoplens.llm.line_rules import judge_documents
from shoplens.llm.near_copies import near_copy_groups
from shoplens.llm.product_search import scaled, top_products
from shoplens.llm.sharding import stratified_shards
from shoplens.llm.source_mixing import mixing_slots
from shoplens.llm.text_quality import fit_quality_model, score_quality
from shoplens.llm.token_count import count_tokens
from shoplens.llm.toxicity import fit_toxicity_model, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fifth."""
    documents = _table(spark, folder, "documents")
    held_out = held_out_fold("doc_id", 5, 0)
    model = fit_toxicity_model(documents.where(~held_out), _table(spark, folder, "labels"))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "sentences")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts that each match the overall mixture of sources."""
    shards = stratified_shards(_table(spark, folder, "documents"), 16)
    no_shard = F.lit(None).cast("int")
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", no_shard.alias("grown_shard"), "source")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of all documents, and whether they fit a context of 512."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and repeated-line rules for all documents."""
    judged = judge_documents(_table(spark, folder, "documents"), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc.doc_id", *counts, "base_failed", "kept", "removed_words")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners, by inner product, of every hundredth embedding among all embeddings."""
    vectors = scaled(_table(spark, folder, "embeddings"))
    return top_products(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, with small sources raised above their natural share."""
    return mixing_slots(_table(spark, folder, "documents").select("doc_id", "source")).select("doc.doc_id", "doc.source", "stream", "block", "slot", "place")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' word-level BPE ids and of the texts they decode to."""
    return token_digests(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from those with a known one outside the held-out third."""
    documents = _table(spark, folder, "documents")
    held_out = held_out_fold("doc_id", 3, 1)
    model = fit_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents: three-word shingles, at most three differing bits."""
    return near_copy_groups(_table(spark, folder, "documents"), shingle=3, max_distance=3)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones outside the held-out quarter."""
    documents = _table(spark, folder, "documents")
    held_out = held_out_fold("doc_id", 4, 2)
    model = fit_quality_model(documents.where(~held_out), _table(spark, folder, "labels"))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words, to look for leaked items."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
