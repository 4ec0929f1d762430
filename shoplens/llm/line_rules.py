"""Quality rules for whole texts, and the removal of lines that a host repeats everywhere.

Menus, notices and footers stand on a large part of a host's documents. Lines are compared
by the hash of their normalised form, counted over the distinct documents of each host, and
lines over the limits are taken out. A document that consisted mostly of such lines is
depleted and rejected, as is one that is too short or repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.numbering import group_label

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Lines with fewer words ("Thanks.", "Chapter 2") recur by chance, more often the larger the host is.
SHORT_LINE = 4


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, white space around words, and the digits in it."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), BLANKS, " "), "[0-9]+", "0"))


#: Words covered by 8-word windows that occur twice or more. The windows are hashed; equal ones are
#: neighbours after sorting, and each repeated window covers up to the start of the next.
REPEATED_WORDS = f"""
IF(windows IS NULL OR size(array_distinct(windows)) = size(windows), 0L,
  aggregate(
    transform(
      transform(array(sort_array(transform(windows, (h, i) -> struct(h, i)))), s ->
        sort_array(transform(
          filter(s, (x, k) -> x.h <=> get(s, k - 1).h OR x.h <=> get(s, k + 1).h), x -> x.i))),
      p -> aggregate(
        transform(p, (at, k) -> least({WINDOW}, coalesce(get(p, k + 1) - at, {WINDOW}))), 0L, (a, n) -> a + n)),
    0L, (a, n) -> a + n))
"""


def text_measures(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The columns ``carry`` as ``doc``, the row's ``host`` and text key, and the counts behind the rules.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` are longs; a null text has none of each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        F.struct(*carry).alias("doc"),
        group_label(F.col("source")).alias("host"),
        F.xxhash64(text).alias("text_hash"),
        F.octet_length(text).alias("text_bytes"),
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0).alias("lines"),
    )
    # The words are bound to a name first: a filter pushed below this step would split the text anew for each window.
    windows = F.expr(f"""get(transform(array(words), w -> IF(size(w) <= {WINDOW}, NULL,
        transform(sequence(1, size(w) - {WINDOW - 1}), i -> xxhash64(slice(w, i, {WINDOW}))))), 0)""")
    counted = split.select(
        "doc", "host", "text_hash", "text_bytes", "lines", F.size("words").alias("n_words"), F.array_join("words", "").alias("joined"), windows.alias("windows")
    )
    symbols = F.octet_length("joined") - F.octet_length(F.regexp_replace("joined", r"[#*$%&|<>]", ""))
    return counted.select(
        "doc",
        "host",
        "text_hash",
        "text_bytes",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.length("joined").cast("bigint").alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(REPEATED_WORDS).alias("n_repeat_words"),
    )


def repeated_lines(documents: DataFrame, *, min_documents: int, min_share: float) -> DataFrame:
    """What each distinct text of a host loses: ``host, text_hash, text_bytes, removed_words, removed_lines``.

    A line goes if at least ``min_documents`` distinct texts of the host hold it, however
    many the host has. A line of fewer than :data:`SHORT_LINE` words must also stand in more
    than ``min_share`` of them. ``removed_lines`` are the hashes of the lines that go;
    texts that lose none have no row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = ["host", "text_hash", "text_bytes"]
    texts = documents.select(
        group_label(F.col("source")).alias("host"), F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes"), F.split(text, "\n").alias("lines")
    )
    lines = (
        texts.select(*key, F.posexplode("lines").alias("at", "line"))
        .select(*key, "at", _line_hash(F.col("line")).alias("line"), F.size(F.array_remove(F.split("line", BLANKS), "")).alias("words"))
        .where("words > 0")
        .distinct()
    )
    per_text = lines.groupBy(*key, "line").agg(F.sum("words").alias("words"), F.min("words").alias("line_words"))
    spread = (
        per_text.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("line_words").alias("line_words"))
        .where(F.col("documents") >= min_documents)
    )
    hosts = texts.select(*key).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    common = (F.col("line_words") >= SHORT_LINE) | (F.col("documents") > F.col("host_documents") * min_share)
    over = spread.join(hosts, "host").where(common).select("host", "line")
    return per_text.join(over, ["host", "line"]).groupBy(*key).agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))


def judge_documents(
    documents: DataFrame, carry: Sequence[str] | None = None, *, min_documents: int = 10, min_share: float = 0.1, min_left: float = 0.3
) -> DataFrame:
    """Judge every whole text of ``documents`` (``doc_id, text, source``; the source is the host).

    Returns each row's columns ``carry`` (all if not given) as ``doc``, with the counts of :func:`text_measures`, ``removed_words``,
    ``removed_lines``, ``base_failed`` (under 20 words, or over 30 % of them in repeated
    8-word windows) and ``kept`` (neither that nor less than ``min_left`` of the words left
    once the host's repeated lines are gone). Copies of a text count as one document of the
    host, and rows without a source share one. Null and empty texts fail. Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    removed = repeated_lines(documents, min_documents=min_documents, min_share=min_share)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        text_measures(documents, documents.columns if carry is None else carry)
        .join(removed, ["host", "text_hash", "text_bytes"], "left")
        .drop("host", "text_hash", "text_bytes")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", F.when(failed, False).otherwise(left >= min_left * F.col("n_words")))
    )


def clean_documents(documents: DataFrame, **limits: float) -> DataFrame:
    """The kept rows of ``documents``, without the lines that their host repeats.

    Limits are those of :func:`judge_documents`. A column ``n_chars`` follows the new text.
    """
    gone = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("removed_lines", _line_hash(line)))
    text = F.when(F.col("removed_lines").isNull(), F.col("doc.text")).otherwise(F.array_join(gone, "\n"))
    kept = judge_documents(documents, **limits).where("kept").select("doc", text.alias("new_text"))
    given = {c: F.col("doc").getField(c).alias(c) for c in documents.columns}
    given["text"] = F.col("new_text").alias("text")
    if "n_chars" in given:
        given["n_chars"] = F.length("new_text").cast(documents.schema["n_chars"].dataType).alias("n_chars")
    return kept.select(*given.values())
