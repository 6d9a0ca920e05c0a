"""Identity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.text import empty_to_null
from shopweave.operators.components import connected_components
from shopweave.operators.joins import lookup_join
from shopweave.workspace import checkpoint


def unified_customers(web: DataFrame) -> DataFrame:
    """Group accounts linked by a shared email or phone, directly or transitively.

    A group's ``unified_id`` is its smallest customer id. Accounts that share an email or phone are
    linked only to the smallest id among them, so the edge count stays linear even when thousands
    of accounts share a value.
    """
    identity_keys = checkpoint(extract_identity_keys(web, normalize_contact_keys()))
    non_null_keys = identity_keys.filter("value IS NOT NULL")
    key_stats = non_null_keys.groupBy("kind", "value").agg(
        F.min("customer_id").alias("a"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        non_null_keys, key_stats.filter("holders > 1"), ["kind", "value"], "inner"
    )
    components = connected_components(edges.selectExpr("a", "customer_id AS b"))
    accounts = checkpoint(
        identity_keys.select("customer_id")
        .distinct()
        .join(components.toDF("customer_id", "unified_id"), "customer_id", "left")
        .withColumn("unified_id", F.coalesce("unified_id", "customer_id"))
    )
    group_sizes = accounts.groupBy("unified_id").agg(F.count("*").alias("group_size"))
    return lookup_join(accounts, group_sizes, ["unified_id"], "inner")


def normalize_contact_keys() -> dict[str, Column]:
    """Return normalized email and phone match keys, which are null if missing or invalid."""
    email = F.lower(F.trim("contact.email"))
    digits = F.regexp_replace("contact.phone", "[^0-9]", "")
    return {"email": F.when(email.contains("@"), email), "phone": empty_to_null(digits)}


def _explode_key_values(columns: Mapping[str, Column]) -> Column:
    """Return an expression that explodes the mapping into (``kind``, ``value``) rows."""
    entries = F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))
    return F.explode(entries).alias("kind", "value")


def extract_identity_keys(web: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return the distinct (``kind``, ``value``) keys across all records of each ``customer_id``."""
    return (
        web.filter("customer_id IS NOT NULL")
        .select("customer_id", _explode_key_values(keys))
        .distinct()
    )
