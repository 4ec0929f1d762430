"""From raw documents to token ids: quality rules, language, near-copies, mixture, tokens.

Each stage takes all documents that the one before it kept. Between stages the documents
are written as Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe_codec import encode_and_decode
from shoplens.llm.columns import content_hash, held_out_fold, reading_place, spare_name
from shoplens.llm.language_id import fit_language_model, in_taught_language, predicted_language
from shoplens.llm.line_rules import clean_documents
from shoplens.llm.near_copies import near_copy_groups
from shoplens.llm.source_mixing import mixed_order
from shoplens.sources.workspace import shared_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and the lines that a source repeats everywhere.

    Null and empty texts are short; repeated rows are judged alike.
    """
    return clean_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, and note the language of the others as ``lang_pred``.

    If none is labelled, only documents without a letter go.
    """
    model = fit_language_model(docs.where(~held_out_fold("doc_id", 3, 1)))
    return docs.where(in_taught_language(docs, model)).withColumn("lang_pred", predicted_language(docs, model)["lang_pred"])


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies; a missing id comes last."""
    # Ids can be missing or stand on several texts, so the row's content is part of its key.
    key = spare_name(docs, "key")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content_hash(docs).alias("content")))
    groups = near_copy_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias(key))
    # Only rows that are equal throughout still share a key.
    return keyed.join(first.distinct(), key, "left_semi").dropDuplicates([key]).drop(key)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that follows the target weights of their sources.

    Texts play no part, null ones included; repeated rows and rows without a source have places of their own.
    """
    return mixed_order(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, the text that they decode to, its place and its language.

    ``file`` and ``row`` sort by the mixture; ``lang_pred`` tells the languages apart in training.

    Spark reads files in an order of its own, so the place is taken from the files themselves;
    it is null for rows that come from elsewhere. Null and empty texts have no ids, and repeated
    rows are encoded one by one.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, tokenizer, [*reading_place(docs), F.col("lang_pred")])


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("near-copies", near_copies),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``, each written to the shared folder and read again."""
    folder = f"{shared_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
