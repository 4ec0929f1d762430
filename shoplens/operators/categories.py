"""Category labels that mean the same, told by the words in their products' names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import amount, fold_key, round_money
from shoplens.plans.components import connected_components
from shoplens.sources.tables import ShopTables

#: Labels mean the same from this cosine of their word profiles on.
ALIKE = 0.53
#: Room for rounding when entries of a profile are left out of the search for candidates.
SLACK = 1e-9


def word_profiles(products: DataFrame) -> DataFrame:
    """``label, word, weight``: how many products of each label have the word, scaled to length 1 per label.

    ``products`` holds ``label, product_name``. Words are unbroken runs of letters and digits, lower-cased.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    counts = products.where(F.col("label").isNotNull()).select("label", F.explode(words).alias("word")).groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    length = F.sqrt(F.sum(F.col("n").cast("double") * F.col("n")).over(Window.partitionBy("label")))
    return counts.select("label", "word", (F.col("n") / length).alias("weight"))


def similar_labels(profiles: DataFrame, alike: float = ALIKE) -> DataFrame:
    """Every pair ``a < b`` of labels whose profiles have a cosine of at least ``alike``.

    A label's most widespread words are left out of the search as long as they alone could not
    reach ``alike``: two similar labels then still share a word, but few others do. Candidates
    are compared over all their words.
    """
    spread = profiles.groupBy("word").agg(F.count(F.lit(1)).alias("labels"))
    widest_first = Window.partitionBy("label").orderBy(F.desc("labels"), F.desc("word"))
    rest = F.sum(F.col("weight") * F.col("weight")).over(widest_first.rowsBetween(Window.unboundedPreceding, 0))
    searched = profiles.join(spread, "word").withColumn("rest", rest).where(F.col("rest") >= alike * alike - SLACK).select("label", "word")
    pairs = (
        searched.withColumnRenamed("label", "a")
        .join(searched.withColumnRenamed("label", "b"), "word")
        .where("a < b")
        .select("a", "b")
        .distinct()
    )
    of_a, of_b = (profiles.toDF(side, "word", f"weight_{side}") for side in ("a", "b"))
    cosine = F.sum(F.col("weight_a") * F.col("weight_b"))
    return pairs.join(of_a, "a").join(of_b, ["b", "word"]).groupBy("a", "b").agg(cosine.alias("cosine")).where(F.col("cosine") >= alike - SLACK)


def merged_category_revenue(t: ShopTables, alike: float = ALIKE) -> DataFrame:
    """Completed revenue per group of category labels that mean the same.

    A label is a category lower-cased and without outer spaces. Similar labels, and labels linked
    through others, form a group: ``category`` is its label with most products, ``labels`` all of
    them, ``products`` its products and ``revenue`` that of their lines with a positive quantity in
    Completed orders. Products without a category are a row of their own.
    """
    products = t.products.select("product_id", "product_name", fold_key("category").alias("label"))
    profiles = word_profiles(products)
    groups = connected_components(similar_labels(profiles, alike).select("a", "b")).toDF("label", "first_label")
    completed = t.shop_orders.where(F.col("status") == "Completed").select("order_id")
    sold = t.order_items.where(F.col("quantity") > 0).join(completed, "order_id", "left_semi").groupBy("product_id").agg(F.sum(amount()).alias("revenue"))
    per_label = products.join(sold, "product_id", "left").groupBy("label").agg(F.count(F.lit(1)).alias("products"), F.sum("revenue").alias("revenue"))
    named = per_label.join(groups, "label", "left").withColumn("group", F.coalesce("first_label", "label"))
    by_size = F.struct(-F.col("products"), "label")
    return named.groupBy("group").agg(
        F.min_by("label", by_size).alias("category"),
        F.when(F.count("label") > 0, F.array_join(F.array_sort(F.collect_list("label")), "|")).alias("labels"),
        F.sum("products").alias("products"),
        round_money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
    ).drop("group")
