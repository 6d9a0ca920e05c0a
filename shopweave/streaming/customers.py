"""Streaming jobs over web and engagement records. Each function starts and returns its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopweave.analytics.sessions import CHECKOUT_PAGE
from shopweave.functions.dates import parse_date
from shopweave.functions.scoring import HIGH_VALUE_AMOUNT, is_high_value
from shopweave.plans.customer.engagement import (
    customer_engagement,
    record_totals,
    explode_sessions,
)
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.customer.web import (
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    flat_transactions,
    with_txn_date,
)
from shopweave.plans.ingest.json_feeds import parse_payloads, web_rejects
from shopweave.schemas import BIGINT, CURATED_ROW, DATE, DOUBLE, TEXT, record
from shopweave.session import session_settings
from shopweave.sinks.ledger import BatchLog, ChangeLog
from shopweave.sources.json_records import accepted_records
from shopweave.streaming.control import Progress
from shopweave.streaming.repeats import deduplicate_stream

# Output schemas. Readers need these because a schema cannot be inferred from an empty output.
STAGED_TRANSACTION = record(
    payload_id=BIGINT,
    **{name: CURATED_ROW[name].dataType for name in TRANSACTION_COLUMNS},
)
SCORE = record(
    customer_id=TEXT,
    loyalty_tier=TEXT,
    loyalty_points=BIGINT,
    total_sessions=BIGINT,
    total_engagement_sec=BIGINT,
    avg_pages_per_session=DOUBLE,
    engagement_score=DOUBLE,
)
ALERT = record(
    customer_id=TEXT,
    txn_id=TEXT,
    txn_amount=DOUBLE,
    txn_currency=TEXT,
    txn_status=TEXT,
    region=TEXT,
)
CHECKOUT_MATCH = record(customer_id=TEXT, txn_id=TEXT, txn_date=DATE)

# Checkout matching is dominated by inserts into five state stores per partition. These defaults
# apply to that job unless overridden in the session config.
_STREAM_JOIN_DEFAULTS = {
    # Tracking the row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each store would otherwise preallocate megabytes of disk on every open, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stage_payloads(
    payloads: DataFrame, staging: BatchLog, quarantine: BatchLog, progress: Progress
) -> list[StreamingQuery]:
    """Append flattened transactions from incoming payloads to staging, and rejects to quarantine.

    Each micro-batch is parsed once for both outputs. A replayed batch overwrites its own files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch).persist()
        try:
            transactions = flat_transactions(
                accepted_records(parsed), keep=["payload_id"]
            )
            staging.write(f"batch {batch_id}", transactions)
            quarantine.write(f"batch {batch_id}", web_rejects(parsed, batch))
        finally:
            parsed.unpersist()

    return [progress.start("payloads", payloads.writeStream.foreachBatch(write_batch))]


def keep_table_current(
    web: DataFrame, logs: DataFrame, table: CustomerMerge, progress: Progress
) -> list[StreamingQuery]:
    """Merge each micro-batch of both streams into the curated table.

    The streams run as one query, so the table has a single writer and one sequence of batch IDs.
    The merge state and the streaming checkpoint must be retained or deleted together.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            f"batch {batch_id}", batch.filter("is_web"), batch.filter("NOT is_web")
        )

    combined = web.withColumn("is_web", F.lit(True)).unionByName(
        logs.withColumn("is_web", F.lit(False)), allowMissingColumns=True
    )
    return [progress.start("customers", combined.writeStream.foreachBatch(merge_batch))]


def publish_scores(
    logs: DataFrame, change_log: ChangeLog, progress: Progress
) -> list[StreamingQuery]:
    """Publish the latest score and loyalty state of the customers updated in each micro-batch."""
    writer = customer_engagement(record_totals(logs)).writeStream.outputMode("update")
    change_log_writer = writer.foreachBatch(
        lambda updates, batch_id: change_log.write(batch_id, updates)
    )
    return [progress.start("scores", change_log_writer)]


def raise_alerts(
    web: DataFrame,
    alerts_dir: str,
    progress: Progress,
    threshold: float = HIGH_VALUE_AMOUNT,
) -> list[StreamingQuery]:
    """Append one alert per transaction, the first time it arrives above the threshold."""
    high_value = flat_transactions(web).filter(is_high_value("txn_amount", threshold))
    with_valid_keys = high_value.select(ALERT.names).dropna(subset=TRANSACTION_KEY)
    alerts = deduplicate_stream(with_valid_keys, TRANSACTION_KEY)
    writer = alerts.writeStream.format("parquet").option("path", alerts_dir)
    return [progress.start("alerts", writer)]


def match_checkouts(
    web: DataFrame,
    logs: DataFrame,
    matches_dir: str,
    progress: Progress,
    num_salts: int = 4096,
) -> list[StreamingQuery]:
    """Append each transaction once it matches a checkout by the same customer on the same day.

    Both sides are deduplicated before the join, so each match is emitted once regardless of arrival
    order. To limit skew, a customer's daily transactions are salted across up to ``num_salts`` keys.
    Checkouts are replicated only to the keys in use, so low-volume days avoid needless fan-out.
    """
    join_keys = ["customer_id", "txn_date"]
    match_columns = CHECKOUT_MATCH.names
    transactions = flat_transactions(web, only=[*TRANSACTION_KEY, "txn_timestamp"])
    purchases = with_txn_date(transactions).select(match_columns).dropna()
    checkouts = (
        explode_sessions(logs, "customer_id", "session_date", "pages_viewed")
        .filter(F.array_contains("pages_viewed", CHECKOUT_PAGE))
        .select("customer_id", parse_date("session_date").alias("txn_date"))
        .dropna()
    )
    salted_join_keys = [*join_keys, "salt"]
    salted = purchases.withColumn(
        "salt", F.pmod(F.xxhash64("txn_id"), F.lit(num_salts))
    )
    active_salts = deduplicate_stream(salted.select(salted_join_keys), salted_join_keys)
    salted_checkouts = active_salts.join(
        deduplicate_stream(checkouts, join_keys), join_keys
    )
    matches = (
        deduplicate_stream(salted, match_columns)
        .join(salted_checkouts, salted_join_keys)
        .select(match_columns)
    )
    writer = matches.writeStream.format("parquet").option("path", matches_dir)
    spark = progress.spark
    settings = {
        key: spark.conf.get(key, value) for key, value in _STREAM_JOIN_DEFAULTS.items()
    }
    with session_settings(spark, settings):
        return [progress.start("matches", writer)]
