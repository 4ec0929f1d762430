"""People behind the accounts: one master record per person, and scores for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import amount, fold_key, iso_date, round_money
from shoplens.plans.ordering import global_rank
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import write_observed


def surviving_ids(customers: DataFrame) -> DataFrame:
    """Map every ``customer_id`` to the ``surviving_id`` of its person.

    Accounts with the same stored e-mail and the same name (lower-cased, without outer
    spaces; NULL equals NULL) are one person, named by the smallest id. An account
    without an e-mail is a person of its own.
    """
    keyed = customers.select("customer_id", fold_key("full_name").alias("name_key"), "email")
    people = (
        keyed.where(F.col("email").isNotNull())
        .groupBy(F.col("name_key").alias("p_name"), F.col("email").alias("p_email"))
        .agg(F.min("customer_id").alias("surviving_id"))
    )
    same = F.col("name_key").eqNullSafe(F.col("p_name")) & (F.col("email") == F.col("p_email"))
    return keyed.join(people, same, "left").select(
        "customer_id", F.coalesce("surviving_id", "customer_id").alias("surviving_id")
    )


def _order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders`` with their ``revenue`` over lines of positive quantity (0 without any)."""
    lines = items.where(F.col("quantity") > 0).groupBy("order_id").agg(F.sum(amount()).alias("revenue"))
    return orders.join(lines, "order_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)))


def customer_master(t: ShopTables, target: str) -> DataFrame:
    """Merge re-registered accounts into one record per person and move their orders to it.

    Writes three tables under ``target``, replacing earlier ones: ``id_map`` (old id to
    surviving id), ``orders`` (orders of known accounts under the surviving ids) and
    ``customers``, the merged records, which are returned: the accounts merged, the newest
    known city, the earliest valid signup day, and the Completed orders and their revenue.
    """
    spark = t.customers.sparkSession
    write_observed(surviving_ids(t.customers), f"{target}/id_map")
    ids = spark.read.parquet(f"{target}/id_map")
    moved = t.shop_orders.join(ids, "customer_id").withColumn("customer_id", F.col("surviving_id"))
    write_observed(moved.select(*t.shop_orders.columns), f"{target}/orders")

    completed = t.shop_orders.where(F.col("status") == "Completed").select("order_id", "customer_id")
    per_account = _order_revenue(completed, t.order_items).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    known_city = F.when(F.col("city").isNotNull(), F.col("customer_id"))
    merged = (
        t.customers.join(ids, "customer_id")
        .join(per_account, "customer_id", "left")
        .groupBy("surviving_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.min("email").alias("email"),
            F.max_by("city", known_city).alias("city"),
            F.min(iso_date("signup_date")).alias("first_signup"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("completed_orders"),
            round_money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("completed_revenue"),
        )
        .withColumnRenamed("surviving_id", "customer_id")
    )
    write_observed(merged, f"{target}/customers")
    return spark.read.parquet(f"{target}/customers")


def rfm_segments(t: ShopTables, as_of: str) -> DataFrame:
    """Score every buying account from 1 to 5 on recency, frequency and spend.

    Completed orders with a valid day up to ``as_of`` count. A score is 1 plus the whole
    part of five times the share of accounts that do strictly worse, so equal values get
    equal scores. Ranks are taken over range partitions; no task holds all accounts.
    """
    day = iso_date("order_date")
    orders = t.shop_orders.where((F.col("status") == "Completed") & (day <= F.lit(as_of).cast("date")))
    accounts = (
        _order_revenue(orders.select("order_id", "customer_id", day.alias("day")), t.order_items)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of).cast("date"), F.max("day")).cast("bigint").alias("recency_days"),
            F.count(F.lit(1)).alias("orders"),
            round_money(F.sum("revenue")).alias("revenue"),
        )
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .withColumn("one", F.lit(1))
    )
    ranked = global_rank(accounts, [F.desc("recency_days")], "r", total_of="one", total_col="accounts")
    ranked = global_rank(global_rank(ranked, [F.asc("orders")], "f"), [F.asc("revenue")], "m")
    scores = {"recency_score": "r", "frequency_score": "f", "monetary_score": "m"}
    return ranked.select(
        "customer_id",
        "recency_days",
        "orders",
        "revenue",
        *(F.expr(f"CAST(1 + 5 * ({rank} - 1) DIV accounts AS INT)").alias(score) for score, rank in scores.items()),
    )
