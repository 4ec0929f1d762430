"""A work list of every row that fails a data-quality check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import fold_key
from shoplens.operators import quality as Q
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import write_observed

#: The key column of each table.
KEYS = {"customers": "customer_id", "products": "product_id", "shop_orders": "order_id", "order_items": "order_item_id"}


def _rarer_spellings(df: DataFrame, column: str) -> DataFrame:
    """Rows whose label is not the commonest spelling of its kind (on ties the smallest is kept)."""
    spellings = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("label", fold_key(column))
    usual = keyed.groupBy("label").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("usual"))
    rarer = keyed.join(usual, "label").where(F.col(column) != F.col("usual")).select(column)
    return df.join(rarer, column, "left_semi")


def _re_registered(customers: DataFrame) -> DataFrame:
    keyed = customers.where(F.col("email").isNotNull()).withColumn("name_key", fold_key("full_name"))
    groups = keyed.groupBy(F.col("name_key").alias("g_name"), F.col("email").alias("g_email")).agg(F.count(F.lit(1)).alias("n"))
    same = F.col("name_key").eqNullSafe(F.col("g_name")) & (F.col("email") == F.col("g_email"))
    return keyed.join(groups.where("n > 1"), same, "left_semi")


def defect_register(t: ShopTables, target: str, as_of: str) -> DataFrame:
    """List every row and check it fails: ``table_name, row_id, check_name, severity``.

    The register is written to ``<target>/register`` and each table's rows without findings
    to ``<target>/clean/<table>``, replacing earlier copies.
    """
    spark = t.customers.sparkSession

    def breaking(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
        """Findings of rules that one row decides by itself, from one pass."""
        failed = F.array_compact(F.array(*(F.when(rule, F.lit(check)) for check, rule in rules.items())))
        return df.withColumn("check_name", F.explode(failed))

    def failing(df: DataFrame, check: str) -> DataFrame:
        return df.withColumn("check_name", F.lit(check))

    found = {
        "customers": [
            failing(_re_registered(t.customers), "DQ1_DUPLICATE_CUSTOMER"),
            breaking(t.customers, {"DQ2_MISSING_EMAIL": F.col("email").isNull(), "DQ2_MISSING_CITY": F.col("city").isNull()}),
            failing(_rarer_spellings(t.customers, "city"), "DQ3_INCONSISTENT_CITY"),
        ],
        "products": [
            failing(_rarer_spellings(t.products, "category"), "DQ3_INCONSISTENT_CATEGORY"),
            breaking(t.products, {"DQ5_NEGATIVE_PRICE": F.col("unit_price") < 0, "DQ5_NULL_PRICE": F.col("unit_price").isNull()}),
        ],
        "shop_orders": [
            failing(Q.orphan_rows(t.shop_orders, t.customers, "customer_id"), "DQ4_ORPHANED_ORDER_CUSTOMER"),
            Q.future_dated_orders(t.shop_orders, as_of),
        ],
        "order_items": [
            failing(Q.orphan_rows(t.order_items, t.products, "product_id"), "DQ4_ORPHANED_ORDERITEM_PRODUCT"),
            breaking(t.order_items, {"DQ5_NEGATIVE_QUANTITY": F.col("quantity") < 0}),
            Q.price_mismatches(t.order_items, t.products, limit=None),
        ],
    }
    severity = F.create_map(*(F.lit(x) for pair in Q.SEVERITY.items() for x in pair))
    findings = [
        df.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"), "check_name")
        for name, checks in found.items()
        for df in checks
    ]
    write_observed(
        reduce(DataFrame.unionByName, findings).withColumn("severity", severity[F.col("check_name")]), f"{target}/register"
    )
    register = spark.read.parquet(f"{target}/register")
    for name, df in t.items():
        flagged = register.where(F.col("table_name") == name).select(F.col("row_id").alias(KEYS[name]))
        write_observed(df.join(flagged, KEYS[name], "left_anti").select(*df.columns), f"{target}/clean/{name}")
    return register
