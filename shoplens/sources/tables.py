"""The four shop tables as one bundle, read with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import iso_date
from shoplens.sources.schemas import DATE_COLUMNS, SHOP_SCHEMAS


@dataclass(frozen=True)
class ShopTables:
    """Raw shop tables exactly as stored: dates are still text, labels untidied."""

    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **tables: DataFrame) -> "ShopTables":
        current = dict(self.items())
        current.update(tables)
        return ShopTables(**current)


def table_path(folder: str, name: str) -> str:
    """Location of one table's Parquet dataset inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


def _one_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Some of the Parquet ``files``: one for each schema that their footers hold. Starts no Spark job."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def stored(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(32) as pool:
        return list(dict(zip(pool.map(stored, files), files, strict=True)).values())


def read_table(spark: SparkSession, folder: str, name: str, *, verify: bool = False) -> DataFrame:
    """Read one shop table with its declared schema.

    With ``verify`` the stored schema of every file is checked first (footer reads, no
    scan), so a missing or mistyped column fails the job instead of reading as NULL.
    """
    declared = SHOP_SCHEMAS[name]
    path = table_path(folder, name)
    if verify:
        stored = spark.read.parquet(path)
        check_schema(stored.schema, declared, name)
        for file in _one_per_schema(spark, [unquote(file) for file in stored.inputFiles()]):
            check_schema(spark.read.parquet(file).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_shop_tables(spark: SparkSession, folder: str, *, verify: bool = False) -> ShopTables:
    """Read the four raw shop tables from ``folder``."""
    return ShopTables(**{name: read_table(spark, folder, name, verify=verify) for name in SHOP_SCHEMAS})


def typed(name: str, df: DataFrame) -> DataFrame:
    """The table with its date text typed as ``DateType`` (malformed text becomes NULL)."""
    col = DATE_COLUMNS.get(name)
    if col is None:
        return df
    return df.withColumn(col, iso_date(col))


def bad_date_flag(name: str) -> F.Column:
    """True for a row whose date text is present but is not a strict ISO day."""
    col = DATE_COLUMNS.get(name)
    if col is None:
        return F.lit(False)
    return F.col(col).isNotNull() & iso_date(col).isNull()


def load_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Read the four shop tables with their declared schemas, type the dates, write them.

    Each table is checked against its declared schema, its date text is typed
    (unparsable text becomes NULL and the row is kept), and the typed table is
    written under ``target``, replacing any earlier copy. Row and bad-date counts
    are observed during that single write, so each table is scanned once.
    Returns one row per table: ``table_name, row_count, bad_dates``.
    """
    from shoplens.sources.writers import write_observed

    report = []
    for name in SHOP_SCHEMAS:
        raw = read_table(spark, folder, name, verify=True)
        flagged = raw.withColumn("_bad_date", bad_date_flag(name))
        out = typed(name, flagged)
        metrics = write_observed(
            out,
            table_path(target, name),
            extra={"bad_dates": F.count_if(F.col("_bad_date"))},
            drop=("_bad_date",),
        )
        report.append((name, metrics["rows"], metrics["bad_dates"]))
    return spark.createDataFrame(report, "table_name string, row_count bigint, bad_dates bigint")
