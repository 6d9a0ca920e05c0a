"""Streaming jobs backfilled from a directory of source tables. Each returns its final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.retail.job import DEFAULT_TABLE
from shopweave.schemas import ENGAGEMENT_DELIVERY, PAYLOAD, RETAIL_SOURCE, WEB_DELIVERY
from shopweave.session import run_concurrently
from shopweave.sinks.ledger import BatchLog, ChangeLog
from shopweave.sources import tables
from shopweave.streaming import customers, retail
from shopweave.streaming.control import Progress
from shopweave.streaming.replay import (
    ReplayFeed,
    create_text_feed,
    create_parquet_feed,
    replay,
)
from shopweave.workspace import Workspace


def _create_run(spark: SparkSession) -> tuple[Workspace, Progress]:
    workspace = Workspace(spark, "stream")
    return workspace, Progress(spark, workspace.path("progress"))


def _create_web_feed(workspace: Workspace, data_dir: str) -> ReplayFeed:
    records = tables.web_customers(workspace.spark, data_dir)
    return create_parquet_feed(records, WEB_DELIVERY, workspace.path("web"))


def _create_engagement_feed(workspace: Workspace, data_dir: str) -> ReplayFeed:
    records = tables.engagement_logs(workspace.spark, data_dir)
    return create_parquet_feed(records, ENGAGEMENT_DELIVERY, workspace.path("logs"))


def _create_customer_feeds(workspace: Workspace, data_dir: str) -> list[ReplayFeed]:
    return run_concurrently(
        workspace.spark,
        lambda: _create_web_feed(workspace, data_dir),
        lambda: _create_engagement_feed(workspace, data_dir),
    )


def stream_web_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and flatten API payloads as they land, and return the staged transactions."""
    workspace, config = _create_run(spark)
    feed = create_parquet_feed(
        tables.web_payloads(spark, data_dir), PAYLOAD, workspace.path("payloads")
    )
    staging, quarantine = (
        BatchLog(spark, workspace.path(name)) for name in ("staging", "quarantine")
    )
    replay(
        lambda: customers.stage_payloads(feed.stream, staging, quarantine, config), feed
    )
    return staging.read(customers.STAGED_TRANSACTION)


def stream_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the web and engagement streams into the curated table, and return it."""
    workspace, config = _create_run(spark)
    web, logs = _create_customer_feeds(workspace, data_dir)
    table = CustomerMerge(spark, workspace.path("state"), workspace.database)
    start_queries = partial(
        customers.keep_table_current, web.stream, logs.stream, table, config
    )
    replay(start_queries, web, logs)
    return table.rows()


def stream_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's score and loyalty state, and return the final values."""
    workspace, config = _create_run(spark)
    feed = _create_engagement_feed(workspace, data_dir)
    change_log = ChangeLog(
        spark, workspace.path("scores"), customers.SCORE, ["customer_id"]
    )
    replay(lambda: customers.publish_scores(feed.stream, change_log, config), feed)
    return change_log.current()


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per high-value transaction, and return the alert log."""
    workspace, config = _create_run(spark)
    feed = _create_web_feed(workspace, data_dir)
    replay(
        lambda: customers.raise_alerts(feed.stream, workspace.path("alerts"), config),
        feed,
    )
    return spark.read.schema(customers.ALERT).parquet(workspace.path("alerts"))


def stream_checkout_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to checkouts on customer and date, and return the matches."""
    workspace, config = _create_run(spark)
    web, logs = _create_customer_feeds(workspace, data_dir)
    matches_dir = workspace.path("matches")
    replay(
        lambda: customers.match_checkouts(web.stream, logs.stream, matches_dir, config),
        web,
        logs,
    )
    return spark.read.schema(customers.CHECKOUT_MATCH).parquet(matches_dir)


def stream_retail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean retail CSV files as they arrive, and return the table."""
    workspace, config = _create_run(spark)
    feed = create_text_feed(
        tables.retail_csv_lines(spark, data_dir), workspace.path("files")
    )
    table = workspace.table(DEFAULT_TABLE)
    replay(
        lambda: retail.ingest_csv_lines(
            feed.stream, table, workspace.path("quarantine"), config
        ),
        feed,
    )
    return spark.table(table).drop("batch")


def stream_retail_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly revenue per country, and return the table."""
    workspace, config = _create_run(spark)
    feed = create_parquet_feed(
        tables.retail_extracts(spark, data_dir), RETAIL_SOURCE, workspace.path("lines")
    )
    table = workspace.table("hourly_revenue")
    pending_dir = workspace.path("pending")
    replay(
        lambda: retail.maintain_hourly_revenue(feed.stream, table, pending_dir, config),
        feed,
    )
    return spark.table(table).drop("month")
