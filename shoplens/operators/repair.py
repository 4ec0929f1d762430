"""Mending what can be mended in the shop tables, with a log of every value changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import iso_date, strip_whitespace
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import write_observed, write_tables

#: Day layouts that are rewritten as yyyy-MM-dd.
OTHER_DAYS = ("dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")
#: Per table its label column, if it has one.
LABELS = {"customers": "city", "products": "category", "shop_orders": "status"}
LOG = "table_name string, row_id bigint, column_name string, old_value string, new_value string"


def _iso_text(column: str) -> Column:
    """The day as ISO text if it is written in another known layout, else the text as stored."""
    other = F.coalesce(*(F.try_to_date(column, layout) for layout in OTHER_DAYS))
    return F.when(iso_date(column).isNull() & other.isNotNull(), F.date_format(other, "yyyy-MM-dd")).otherwise(F.col(column))


def _labels(df: DataFrame, column: str) -> DataFrame:
    """The commonest spelling of each label of ``column``: ``key, spelling``. Case and outer white space tell none apart."""
    plain = df.where(F.col(column).isNotNull()).select(strip_whitespace(column).alias("spelling"))
    counts = plain.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("spelling").alias("key")).agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling"))


def _mended(name: str, df: DataFrame) -> DataFrame:
    """``df`` with a column ``mended`` that holds the new values of the columns that can be mended, by name."""
    new = {
        "customers": {"full_name": strip_whitespace("full_name"), "email": F.lower(strip_whitespace("email")), "signup_date": _iso_text("signup_date")},
        "products": {"unit_price": F.abs("unit_price")},
        "shop_orders": {"order_date": _iso_text("order_date")},
        "order_items": {"quantity": F.abs("quantity")},
    }[name]
    if label := LABELS.get(name):
        spellings = _labels(df, label)
        df = df.join(spellings, F.lower(strip_whitespace(label)) == F.col("key"), "left")
        new[label] = F.col("spelling")
    return df.withColumn("mended", F.struct(*(value.alias(column) for column, value in new.items())))


def repair_shop_tables(t: ShopTables, target: str) -> DataFrame:
    """Write the four tables with their mendable defects mended to ``target``, and return the log of changes.

    Names and e-mails lose outer white space, e-mails also capital letters; cities, categories and
    statuses take their commonest spelling; real days in other layouts become ISO days; negative catalog
    prices and quantities lose their sign. Anything else stays as stored, and every row survives. The log, written to ``target``/changes, has
    a row per changed value: ``table_name, row_id, column_name, old_value, new_value``. Repairing the
    repaired tables changes nothing.
    """
    spark = t.customers.sparkSession
    repaired, changes = {}, []
    for name, df in t.items():
        mended = _mended(name, df)
        columns = mended.schema["mended"].dataType.names
        repaired[name] = mended.select(*(F.col(f"mended.{c}").alias(c) if c in columns else F.col(c) for c in df.columns))
        changed = F.array(
            *(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"mended.{c}").cast("string").alias("new_value")) for c in columns)
        )
        found = mended.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), F.inline(changed))
        changes.append(found.where("NOT old_value <=> new_value"))
    write_tables(ShopTables(**repaired), target)
    write_observed(reduce(DataFrame.unionByName, changes), f"{target}/changes")
    return spark.read.schema(LOG).parquet(f"{target}/changes")
