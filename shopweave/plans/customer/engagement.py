"""Transform nested engagement records into sessions, rollups and scores.

Rollups store sums and the maximum loyalty state, never averages, so they can be re-aggregated.
This is how the batch job, the incremental merge and the streaming jobs produce the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.scoring import engagement_score
from shopweave.operators.nested import flatten
from shopweave.operators.ranking import keep_latest

# Columns that sort engagement records in delivery order.
ENGAGEMENT_DELIVERY_ORDER = ("landed_at", "record_id")
SESSION_KEY = ["customer_id", "session_id"]
LOYALTY_STATE_KEY = ("customer_id", "loyalty_tier", "loyalty_points")

# Maps each flattened column to its field path in an engagement record.
SESSION_COLUMNS = {
    "session_id": "sessions[].session_id",
    "device_type": "sessions[].device.type",
    "device_os": "sessions[].device.os",
    "session_duration_sec": "sessions[].duration_sec",
    "pages_viewed": "sessions[].pages_viewed",
    "session_date": "sessions[].date",
    "loyalty_tier": "loyalty.tier",
    "loyalty_points": "loyalty.points",
}

ENGAGEMENT_DEFAULTS = {
    "loyalty_tier": "unrated",
    "total_sessions": 0,
    "total_engagement_sec": 0,
}

# Maps each additive rollup measure to the SQL expression that computes it for one record.
RECORD_MEASURES = {
    "total_sessions": "zeroifnull(array_size(array_compact(sessions.session_id)))",
    "total_engagement_sec": "aggregate(array_compact(sessions.duration_sec), bigint(NULL), "
    "(total, seconds) -> zeroifnull(total) + seconds)",
    "page_views": "aggregate(sessions.pages_viewed, 0, "
    "(total, pages) -> total + zeroifnull(array_size(pages)))",
    "page_lists": "aggregate(sessions.pages_viewed, 0, "
    "(total, pages) -> total + int(pages IS NOT NULL))",
}


def explode_sessions(
    logs: DataFrame, *columns: str, position: str | None = None
) -> DataFrame:
    """Explode records to one row per session, keeping sessionless records with null session columns.

    ``columns`` are names from ``SESSION_COLUMNS`` or columns of the record; nothing else is read.
    """
    field_paths = {name: SESSION_COLUMNS.get(name, name) for name in columns}
    return flatten(logs, "sessions", field_paths, position)


def flat_sessions(logs: DataFrame) -> DataFrame:
    """Return every session with its device, page count and its record's loyalty state."""
    sessions = explode_sessions(logs, "customer_id", *SESSION_COLUMNS)
    with_page_counts = sessions.withColumn("pages_viewed", F.array_size("pages_viewed"))
    return with_page_counts.withColumnRenamed("pages_viewed", "pages_viewed_count")


def versioned_sessions(logs: DataFrame, *columns: str) -> DataFrame:
    """Return every delivered version of the sessions with non-null customer and session ids."""
    selected_columns = [*SESSION_KEY, *columns, *ENGAGEMENT_DELIVERY_ORDER]
    return explode_sessions(logs, *selected_columns, position="position").dropna(
        subset=SESSION_KEY
    )


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the most recently delivered version of each session."""
    version_columns = [*ENGAGEMENT_DELIVERY_ORDER, "position"]
    return keep_latest(sessions, SESSION_KEY, version_columns).drop(*version_columns)


def record_totals(logs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Compute rollup measures per record, aggregating arrays in place to avoid shuffling sessions."""
    return logs.selectExpr(
        "customer_id",
        "loyalty.tier AS loyalty_tier",
        "bigint(loyalty.points) AS loyalty_points",
        *(f"{expr} AS {name}" for name, expr in RECORD_MEASURES.items()),
        "struct(loyalty.last_updated, bigint(loyalty.points) AS points, loyalty.tier) AS loyalty",
        *extra_exprs,
    )


def roll_up(totals: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Aggregate record totals or finer-grained rollups, keeping the latest ``loyalty`` state."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in RECORD_MEASURES),
        F.max("loyalty").alias("loyalty"),
    )


def loyalty_state_rollup(logs: DataFrame) -> DataFrame:
    """Build the staging rollup, with one row per customer and loyalty state."""
    return roll_up(record_totals(logs), LOYALTY_STATE_KEY)


def rollup_metrics(rollup: DataFrame, *extra_columns: str) -> DataFrame:
    """Select a rollup's reporting metrics, replacing the page counters with pages per session."""
    avg_pages = F.try_divide("page_views", "page_lists").alias("avg_pages_per_session")
    return rollup.select(
        *LOYALTY_STATE_KEY,
        "total_sessions",
        "total_engagement_sec",
        avg_pages,
        *extra_columns,
    )


def with_engagement_score(rollup: DataFrame) -> DataFrame:
    """Apply a rollup's latest loyalty state, fill in defaults and add the engagement score."""
    with_latest_loyalty = rollup.withColumns(
        {
            "loyalty_tier": F.col("loyalty.tier"),
            "loyalty_points": F.col("loyalty.points"),
        }
    )
    return with_latest_loyalty.fillna(ENGAGEMENT_DEFAULTS).withColumn(
        "engagement_score",
        engagement_score("total_engagement_sec", "page_views", "page_lists"),
    )


def customer_engagement(totals: DataFrame) -> DataFrame:
    """Return the latest loyalty state, session metrics and score for each non-null customer id."""
    per_customer = roll_up(totals.filter("customer_id IS NOT NULL"))
    return rollup_metrics(with_engagement_score(per_customer), "engagement_score")
