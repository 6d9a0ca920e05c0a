"""Late-arriving data metrics, used to size the lookback window for reloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_date
from shopweave.plans.customer.engagement import SESSION_KEY, explode_sessions
from shopweave.plans.customer.web import (
    TRANSACTION_KEY,
    flat_transactions,
    with_txn_date,
)


def lateness_distribution(web: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return the event count and cumulative share per source and ``days_late``.

    Events are transactions and sessions with a complete key and a valid date. Lateness is measured
    at first delivery. Counts are aggregated first, so each source's window partition holds only
    one row per ``days_late`` value.
    """
    transactions = with_txn_date(flat_transactions(web, keep=["pulled_at"]))
    sessions = explode_sessions(engagement, *SESSION_KEY, "session_date", "landed_at")
    sessions = sessions.withColumn("session_date", parse_date("session_date"))
    counts = _count_delays(
        "web", transactions, TRANSACTION_KEY, "txn_date", "pulled_at"
    ).union(
        _count_delays("engagement", sessions, SESSION_KEY, "session_date", "landed_at")
    )
    window = Window.partitionBy("source")
    share = F.sum("events").over(window.orderBy("days_late")) / F.sum("events").over(
        window
    )
    return counts.withColumn("share_arrived", share)


def _count_delays(
    source: str,
    events: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    arrival_column: str,
) -> DataFrame:
    return (
        events.dropna(subset=[*key_columns, date_column])
        .groupBy(*key_columns, date_column)
        .agg(F.min(arrival_column).cast("date").alias("arrived"))
        .groupBy(
            F.lit(source).alias("source"),
            F.datediff("arrived", date_column).alias("days_late"),
        )
        .agg(F.count("*").alias("events"))
    )
