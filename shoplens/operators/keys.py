"""Finding a set of tables' keys, and which columns refer to them, from the rows alone."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One value in so many is looked at first; a repeated one there already proves that a column set is no key.
FIRST_LOOK = 64


def _marks(sets: list[tuple[str, ...]]) -> list[Column]:
    """For each column set its number and 128 bits that stand for a row's values."""
    return [
        F.struct(F.lit(i).alias("number"), *(F.xxhash64(F.lit(seed), *(x for c in s for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull()))).alias(f"half_{seed}") for seed in (1, 2)))
        for i, s in enumerate(sets)
    ]


def _repeated(df: DataFrame, sets: list[tuple[str, ...]], one_in: int) -> set[int]:
    """The numbers of the ``sets`` with a repeated value, looking at one value in ``one_in``."""
    marks = df.select(F.inline(F.array(*_marks(sets)))).where(F.pmod("half_1", F.lit(one_in)) == 0)
    found = marks.groupBy("number", "half_1", "half_2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("number").distinct()
    return {r.number for r in found.collect()}


def unique_column_sets(df: DataFrame, max_columns: int = 3) -> list[tuple[str, ...]]:
    """The smallest sets of up to ``max_columns`` columns of ``df`` in which no two rows agree; NULL equals NULL.

    Sets are tried by size, and none that holds a key is tried again. A set is given up on the
    first look at a small part of its values if one repeats there; only the others take a full
    count. Columns of floating-point numbers, arrays, maps and structs are no keys. An empty table has none.
    """
    kinds = (T.DoubleType, T.FloatType, T.ArrayType, T.MapType, T.StructType, T.VariantType)
    columns = [f.name for f in df.schema.fields if not isinstance(f.dataType, kinds)]
    keys: list[tuple[str, ...]] = []
    if df.isEmpty():
        return keys
    for size in range(1, max_columns + 1):
        open_sets = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)]
        for one_in in (FIRST_LOOK, 1):
            if open_sets:
                repeated = _repeated(df, open_sets, one_in)
                open_sets = [s for i, s in enumerate(open_sets) if i not in repeated]
        keys += open_sets
    return keys


def table_keys(tables: Mapping[str, DataFrame], max_columns: int = 3) -> DataFrame:
    """``table_name, key_columns, columns``: the smallest keys of every table (see :func:`unique_column_sets`)."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, ", ".join(key), len(key)) for name, df in tables.items() for key in unique_column_sets(df, max_columns)]
    return spark.createDataFrame(rows, "table_name string, key_columns string, columns int")


def table_references(tables: Mapping[str, DataFrame], least_known: float = 0.9) -> DataFrame:
    """Which whole-number columns refer to which single-column keys, found by comparing their distinct values.

    A column refers to a key of another table if at least ``least_known`` of its filled rows hold
    one of that key's values, so some orphans do no harm. Where several keys would do, it refers to
    the one whose values it uses the largest part of. All columns are compared at once: each
    distinct value meets the columns that hold it. Returns ``child_table, child_column,
    parent_table, parent_column, known_share`` (of rows) and ``used_share`` (of the key's values).
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]
    keys = [i for i, (name, column) in enumerate(columns) if unique_column_sets(tables[name].select(F.col(f"`{column}`")), 1)]
    schema = "child_table string, child_column string, parent_table string, parent_column string, known_share double, used_share double"
    if not keys:
        return spark.createDataFrame([], schema)
    values = None
    for name, df in tables.items():
        own = [F.struct(F.lit(i).alias("holder"), F.col(f"`{c}`").cast("bigint").alias("value")) for i, (n, c) in enumerate(columns) if n == name]
        if own:
            some = df.select(F.inline(F.array(*own))).where("value IS NOT NULL").groupBy("holder", "value").agg(F.count(F.lit(1)).alias("rows"))
            values = some if values is None else values.unionByName(some)
    # Few sets of columns share a value, however many values there are.
    met = values.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("holder", "rows"))).alias("held"))
    sums = met.select(F.col("held.holder").alias("holders"), F.inline("held")).groupBy("holders", "holder").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values"))
    found = sums.collect()

    def total(what: str, column: int, beside: int) -> int:
        return sum(r[what] for r in found if r.holder == column and beside in r.holders)

    rows = []
    for child, (table, column) in enumerate(columns):
        filled = total("rows", child, child)
        parents = [p for p in keys if columns[p][0] != table and child not in keys and filled]
        fits = {p: total("values", p, child) / total("values", p, p) for p in parents if total("rows", child, p) >= least_known * filled}
        if fits:
            parent = max(fits, key=fits.get)
            rows.append((table, column, *columns[parent], total("rows", child, parent) / filled, fits[parent]))
    return spark.createDataFrame(rows, schema)
