"""Small column helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spare_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def held_out_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the rows whose CRC-32 of the id's text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def _holds_map(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return any(_holds_map(f.dataType) for f in kind.fields)
    return isinstance(kind, T.MapType) or isinstance(kind, T.ArrayType) and _holds_map(kind.elementType)


def content_hash(df: DataFrame, inside: str = "") -> Column:
    """A hash of all columns of ``df``, or of those that the struct ``inside`` took over from it.

    Maps, which can't be hashed, count by their text: the same entries in another order differ.
    """
    columns = [(F.col(f"{inside}.`{f.name}`" if inside else f"`{f.name}`"), f) for f in df.schema.fields]
    return F.xxhash64(*(F.to_json(F.struct(c)) if _holds_map(f.dataType) else c for c, f in columns))


def reading_place(df: DataFrame) -> list[Column]:
    """Where each row of files written in order stands: ``file`` (the writing task's number) and ``row`` in it.

    Both are null if ``df`` is not read straight from Parquet files.
    """
    if not df.inputFiles():
        return [F.lit(None).cast("int").alias("file"), F.lit(None).cast("bigint").alias("row")]
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    return [number.try_cast("int").alias("file"), F.col("_metadata.row_index").alias("row")]
