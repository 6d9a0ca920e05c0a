"""Data quality reports on joining and deduplicating the customer sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.text import normalize_id
from shopweave.operators.joins import lookup_join, left_join
from shopweave.plans.customer.web import TRANSACTION_KEY, versioned_transactions


def rows_per_customer(df: DataFrame) -> DataFrame:
    """Count rows per ``customer_id``, including null IDs."""
    return df.groupBy("customer_id").agg(F.count("*").alias("rows"))


def joined_rows_per_customer(transactions: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute :func:`rows_per_customer` for the left join of the two inputs.

    Multiplies per-customer counts to avoid materializing the full join.
    """
    state_counts = rows_per_customer(rollup).withColumnRenamed("rows", "states")
    return left_join(
        rows_per_customer(transactions), state_counts, ["customer_id"]
    ).selectExpr("customer_id", "rows * coalesce(states, 1) AS rows")


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each stage's per-customer counts into row, customer and null-ID row totals."""
    counts = [
        per_customer.agg(
            F.lit(name).alias("stage"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.count("customer_id").alias("customer_count"),
            F.expr(
                "zeroifnull(sum(rows) FILTER (WHERE customer_id IS NULL)) AS null_id_rows"
            ),
        )
        for name, per_customer in stages.items()
    ]
    return reduce(DataFrame.union, counts)


def source_coverage(web: DataFrame, engagement: DataFrame) -> DataFrame:
    """Report source coverage and the number of distinct loyalty states for each customer ID.

    ``near_match`` flags an unmatched ID found in the other source with different case or padding.
    """
    web_counts = web.groupBy("customer_id").agg(F.count("*").alias("web_records"))
    loyalty_states = engagement.groupBy(
        "customer_id", "loyalty.tier", "loyalty.points"
    ).agg(F.count("*").alias("engagement_records"))
    customers = (
        web_counts.unionByName(loyalty_states, allowMissingColumns=True)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.zeroifnull(F.sum("web_records")).alias("web_records"),
            F.zeroifnull(F.sum("engagement_records")).alias("engagement_records"),
            F.count("engagement_records").alias("loyalty_states"),
        )
        .withColumn("loose_id", normalize_id("customer_id"))
    )
    normalized_coverage = customers.groupBy("loose_id").agg(
        F.expr("max(web_records) > 0 AND max(engagement_records) > 0").alias(
            "loosely_in_both"
        )
    )
    coverage = (
        F.when(F.col("web_records") == 0, "engagement_only")
        .when(F.col("engagement_records") == 0, "web_only")
        .otherwise("both")
    )
    return lookup_join(customers, normalized_coverage, ["loose_id"]).select(
        "customer_id",
        coverage.alias("coverage"),
        "web_records",
        "engagement_records",
        "loyalty_states",
        ((coverage != "both") & F.col("loosely_in_both")).alias("near_match"),
    )


def transaction_conflicts(web: DataFrame) -> DataFrame:
    """Report duplicate transaction keys; ``versions`` is 1 if the duplicates have equal values."""
    transactions = versioned_transactions(web).dropna(subset=["customer_id"])
    value_columns = [
        "txn_amount",
        "txn_currency",
        "txn_category",
        "txn_timestamp",
        "txn_status",
    ]
    versions = (
        transactions.filter("version.position IS NOT NULL")
        .groupBy(*TRANSACTION_KEY, *value_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("version").alias("first_seen"),
            F.max("version").alias("last_seen"),
        )
    )
    per_key = versions.groupBy(*TRANSACTION_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("txn_amount").alias("min_amount"),
        F.max("txn_amount").alias("max_amount"),
        F.min_by("txn_status", "first_seen").alias("first_status"),
        F.max_by("txn_status", "last_seen").alias("last_status"),
    )
    return per_key.filter("copies > 1")
