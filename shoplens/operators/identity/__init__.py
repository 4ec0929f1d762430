"""Customer identity: which accounts belong to one person.

Re-registered people leave several accounts behind. The strict duplicate check
(:func:`shoplens.operators.quality.duplicate_customers`) matches a normalised name
plus the exact e-mail. The jobs here go further:

* :func:`loose_duplicate_customers` folds names and e-mails more loosely;
* :func:`customer_identity_clusters` follows shared e-mails and name-plus-signup
  matches transitively, as connected components;
* :func:`fuzzy_duplicate_customers` proposes pairs of similar, unequal names or
  e-mails (typing slips) from single-deletion neighbourhoods.

No job compares all pairs of accounts: accounts are linked through the keys they
share (a group key, or a deletion variant of a distinct value), so the work grows
with the number of accounts and keys, not with their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import loose_name_key, strip_whitespace
from shoplens.operators.quality import grouped_id_lists
from shoplens.plans.components import connected_components


def email_key(col: str = "email") -> F.Column:
    """E-mail lower-cased with all leading and trailing white space removed."""
    return strip_whitespace(F.lower(F.col(col)))


def strict_name_key(col: str = "full_name") -> F.Column:
    """Name lower-cased with all leading and trailing white space (tabs included) removed."""
    return strip_whitespace(F.lower(F.col(col)))


def loose_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Duplicate-account groups on loosely folded names and e-mails.

    ``name_key`` collapses every inner white-space run to one space and strips
    the edges; ``email_key`` is lower-cased and stripped. Accounts without an
    e-mail are skipped. Hot groups (such as a shared placeholder address) are
    assembled from sorted id ranges, so no task sorts the whole group.
    """
    keyed = customers.where(F.col("email").isNotNull()).select(
        loose_name_key("full_name").alias("name_key"), email_key().alias("email_key"), "customer_id"
    )
    return grouped_id_lists(
        keyed, ["name_key", "email_key"], "customer_id", count_col="duplicate_count", ids_col="affected_ids"
    )


def _memberships(customers: DataFrame) -> DataFrame:
    """(customer_id, link key) for every key shared by two or more accounts."""
    by_email = customers.where(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("e\u0001"), email_key()).alias("link")
    )
    by_name = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id",
        F.concat(F.lit("n\u0001"), strict_name_key(), F.lit("\u0001"), F.col("signup_date")).alias("link"),
    )
    links = by_email.unionByName(by_name).where(F.col("link").isNotNull()).distinct()
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("link")
    return links.join(shared, "link", "left_semi")


def account_links(customers: DataFrame) -> DataFrame:
    """Links ``a, b`` from each account to the smallest account it shares a key with."""
    memberships = _memberships(customers)
    smallest = memberships.groupBy("link").agg(F.min("customer_id").alias("b"))
    return memberships.join(smallest, "link").select(F.col("customer_id").alias("a"), "b").distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Accounts of one person, as connected components of shared-key links.

    Two accounts link when their e-mails agree after lower-casing and stripping
    white space (NULL never links), or when their strict name keys agree and
    their signup texts are equal and not NULL. Returns one row per account in a
    cluster of two or more: ``customer_id, cluster_id`` (the cluster's smallest
    id) and ``cluster_size``.
    """
    labels = connected_components(account_links(customers)).withColumnRenamed("node", "customer_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where(
        F.col("cluster_size") > 1
    )
    return (
        labels.join(sizes, "component")
        .select(
            "customer_id",
            F.col("component").cast("bigint").alias("cluster_id"),
            F.col("cluster_size").cast("bigint").alias("cluster_size"),
        )
    )


_DELETIONS = "transform(sequence(0, length(value)), i -> IF(i = 0, value, concat(substr(value, 1, i - 1), substr(value, i + 1))))"


def similar_values(values: DataFrame) -> DataFrame:
    """All pairs of distinct ``value`` strings that agree after leaving out at most one letter of each.

    That covers a letter added, lost or changed, and two neighbours swapped. Such pairs
    share a single-deletion variant (the value or a string one character shorter), so the
    join on variants finds every one of them. Values are deduplicated first, so a value
    held by many accounts is one row.
    """
    distinct = values.where(F.col("value").isNotNull() & (F.length("value") > 0)).distinct()
    variants = distinct.select("value", F.explode(F.array_distinct(F.expr(_DELETIONS))).alias("variant"))
    a = variants.select(F.col("variant"), F.col("value").alias("value_a"))
    b = variants.select(F.col("variant"), F.col("value").alias("value_b"))
    # Spark sizes the variants by the values that they come from. It would broadcast them, many times that size.
    pairs = (
        a.join(b.hint("merge"), "variant")
        .where(F.col("value_a") < F.col("value_b"))
        .select("value_a", "value_b")
        .distinct()
    )
    return pairs.withColumn("edit_distance", F.levenshtein("value_a", "value_b"))


def fuzzy_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Candidate pairs of accounts whose loose name or e-mail keys agree but for one letter of each.

    One row per pair of similar distinct values: ``match_kind`` ('name' or
    'email'), the two values, their edit distance, how many accounts hold each,
    and the lowest account id holding each (``customer_id_a``, ``customer_id_b``).
    Every account holding ``value_a`` is a candidate duplicate of every account
    holding ``value_b``.
    """
    parts = []
    for kind, key in (("name", loose_name_key("full_name")), ("email", email_key())):
        holders = customers.select("customer_id", key.alias("value")).where(F.col("value").isNotNull())
        per_value = holders.groupBy("value").agg(
            F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("accounts")
        )
        pairs = similar_values(per_value.select("value"))
        va = per_value.select(F.col("value").alias("value_a"), F.col("first_id").alias("customer_id_a"), F.col("accounts").alias("accounts_a"))
        vb = per_value.select(F.col("value").alias("value_b"), F.col("first_id").alias("customer_id_b"), F.col("accounts").alias("accounts_b"))
        parts.append(
            pairs.join(va, "value_a")
            .join(vb, "value_b")
            .select(
                F.lit(kind).alias("match_kind"),
                "customer_id_a",
                "customer_id_b",
                "value_a",
                "value_b",
                F.col("edit_distance").cast("bigint").alias("edit_distance"),
                F.col("accounts_a").cast("bigint").alias("accounts_a"),
                F.col("accounts_b").cast("bigint").alias("accounts_b"),
            )
        )
    return parts[0].unionByName(parts[1])
