"""Side-effect-free transformations that build the curated customer rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import run_stamp
from shopweave.functions.scoring import ENGAGED_SCORE, HIGH_VALUE_AMOUNT, is_high_value
from shopweave.operators.joins import left_join
from shopweave.plans.customer.engagement import (
    ENGAGEMENT_DEFAULTS,
    customer_engagement,
    record_totals,
    rollup_metrics,
)
from shopweave.plans.customer.web import (
    TRANSACTION_COLUMNS,
    WEB_DELIVERY_ORDER,
    deduplicate_transactions,
    versioned_transactions,
)
from shopweave.schemas import (
    CURATED_ROW,
    ENGAGEMENT_RECORD,
    WEB_RECORD,
    require_columns,
    require_schema,
)


def validate_source_schemas(
    web: DataFrame, logs: DataFrame, delivery_order: Sequence[str] = WEB_DELIVERY_ORDER
) -> None:
    """Raise an error listing the offending columns if a source does not match its schema."""
    require_schema(web, WEB_RECORD, "web source")
    require_columns(web, list(delivery_order), "web source")
    require_schema(logs, ENGAGEMENT_RECORD, "engagement source")


def curate(
    transaction_versions: DataFrame,
    engagement_totals: DataFrame,
    run_time: datetime | None = None,
    high_value_amount: float = HIGH_VALUE_AMOUNT,
) -> DataFrame:
    """Return one row per customer and transaction, with engagement metrics, score and flags.

    Both sides are reduced to one row per key before the join, so it never fans out. Customers
    without engagement are kept; customers without transactions are excluded.
    """
    deduplicated = deduplicate_transactions(transaction_versions)
    joined = left_join(
        deduplicated, customer_engagement(engagement_totals), ["customer_id"]
    )
    return finalize_curated_rows(joined, run_time, high_value_amount).select(
        CURATED_ROW.names
    )


def finalize_curated_rows(
    joined: DataFrame,
    run_time: datetime | None = None,
    high_value_amount: float = HIGH_VALUE_AMOUNT,
) -> DataFrame:
    """Fill in engagement defaults and add the high-value flag and load timestamp."""
    derived_columns = {
        "is_high_value": is_high_value("txn_amount", high_value_amount),
        "load_timestamp": F.lit(run_stamp(run_time)),
    }
    return joined.fillna(ENGAGEMENT_DEFAULTS).withColumns(derived_columns)


def curated_rows(
    web: DataFrame, logs: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build the curated rows directly from nested web and engagement records."""
    return curate(versioned_transactions(web), record_totals(logs), run_time)


def stitched_rows(transactions: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left-join flattened transactions to each of their customer's loyalty states, uncleansed."""
    projected = transactions.select(*TRANSACTION_COLUMNS)
    return left_join(projected, rollup_metrics(rollup), ["customer_id"])


def filter_high_value_or_engaged(
    curated: DataFrame, score_threshold: float = ENGAGED_SCORE
) -> DataFrame:
    """Return the curated rows that are high value or belong to an engaged customer."""
    return curated.filter(
        F.col("is_high_value") | (F.col("engagement_score") > score_threshold)
    )


def preview(curated: DataFrame, score_threshold: float = ENGAGED_SCORE) -> DataFrame:
    """Return summary columns for high-value or engaged rows, by descending engagement score."""
    columns = "customer_id name region loyalty_tier txn_amount engagement_score is_high_value".split()
    filtered = filter_high_value_or_engaged(curated, score_threshold).select(columns)
    return filtered.orderBy(F.desc_nulls_last("engagement_score"), F.xxhash64(*columns))
