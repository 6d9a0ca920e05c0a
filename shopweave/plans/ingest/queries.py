"""Entry points that run the ingestion jobs on a directory of source tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.plans.customer.web import flat_transactions
from shopweave.plans.ingest import json_feeds, json_inference, warehouse
from shopweave.plans.ingest.csv_inference import infer_column_types
from shopweave.plans.ingest.schema_evolution import NewField, append_with_new_fields
from shopweave.plans.retail.clean import RENAMED_COLUMNS
from shopweave.schemas import BIGINT, TEXT, WEB_RECORD
from shopweave.session import run_concurrently
from shopweave.sinks.catalog import replace_table
from shopweave.sinks.files import stage
from shopweave.sources import retail_csv, tables
from shopweave.sources.json_records import accepted_records, rejected_units
from shopweave.sources.text_files import read_lines, unpack_archive
from shopweave.workspace import Workspace, materialize

# Fields added to the API after its schema was declared.
NEW_WEB_FIELDS = (
    NewField("referral.source", "referral_source", TEXT),
    NewField("referral.level", "referral_level", BIGINT),
    NewField("transactions[].coupon", "txn_coupon", TEXT),
)


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.web_payloads(spark, data_dir), tables.engagement_lines(
        spark, data_dir
    )


def web_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses, parse them, and return one row per accepted customer record."""
    workspace = Workspace(spark, "ingest")
    payloads = tables.web_payloads(spark, data_dir)
    records = json_feeds.land_web(payloads, workspace.path("landing"), workspace.folder)
    return json_feeds.summarize_web(records)


def raw_landing_table(
    spark: SparkSession, data_dir: str, second_landing: date = date(2026, 1, 16)
) -> DataFrame:
    """Land the payloads in two batches and return the raw table's contents after each batch."""
    workspace = Workspace(spark, "analytics")
    landing_dir = workspace.path("landing")
    warehouse.set_up_warehouse(
        spark, landing_dir, workspace.path("engagement"), workspace.database
    )

    def land_and_read(batch_no: int, payloads: DataFrame) -> DataFrame:
        json_feeds.land_web(payloads, landing_dir, workspace.path(f"work_{batch_no}"))
        transactions = warehouse.raw_transactions(spark, workspace.database)
        return materialize(transactions.select(F.lit(batch_no).alias("landing"), "*"))

    payloads = tables.web_payloads(spark, data_dir)
    first_batch, second_batch = tables.split_by_delivery(
        payloads, "pulled_at", second_landing
    )
    return land_and_read(1, first_batch).union(land_and_read(2, second_batch))


def staging_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged transactions, then append payload transactions with three new fields."""
    table = Workspace(spark, "staging").table("web_transactions")
    replace_table(flat_transactions(tables.web_customers(spark, data_dir)), table)
    return append_with_new_fields(
        tables.web_payloads(spark, data_dir), table, NEW_WEB_FIELDS
    )


def engagement_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory of engagement files and return one row per accepted record."""
    workspace = Workspace(spark, "ingest")
    logs_dir = unpack_archive(
        tables.engagement_lines(spark, data_dir), workspace.path("engagement")
    )
    records = json_feeds.ingest_engagement(
        spark, logs_dir, workspace.path("quarantine")
    )
    return json_feeds.summarize_engagement(records)


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the failed API calls and rejected units of both feeds as one table."""
    rejects = json_feeds.all_rejects(*_read_raw_feeds(spark, data_dir))
    table = Workspace(spark, "ingest").table("json_quarantine")
    return replace_table(rejects, table, ["source"]).select(rejects.columns)


def web_quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and list valid web records rejected because their array contained an invalid one."""
    parsed = json_feeds.parse_payloads(tables.web_payloads(spark, data_dir))
    records = json_feeds.salvaged_records(rejected_units(parsed), WEB_RECORD)
    return stage(records, Workspace(spark, "ingest").path("salvaged")).selectExpr(
        "payload_id",
        "unit_no",
        "place",
        "customer_id",
        "array_size(transactions) AS txn_count",
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the raw JSON and the declared schemas."""
    records = json_inference.parse_variant_records(
        json_feeds.all_units(*_read_raw_feeds(spark, data_dir))
    )
    return json_inference.schema_drift(records, json_feeds.FEED_SCHEMAS)


def json_inferred_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each feed as flat Parquet with a schema inferred from all of its records.

    Returns the union of both staged feeds, with nulls in columns that belong to the other feed.
    """
    workspace = Workspace(spark, "inferred")
    records = json_inference.parse_variant_records(
        json_feeds.all_units(*_read_raw_feeds(spark, data_dir))
    )

    def stage_feed(source: str) -> DataFrame:
        flattened = json_inference.flatten_inferred(
            records.filter(F.col("source") == source)
        )
        return stage(flattened, workspace.path(source))

    staged = run_concurrently(
        spark, *(partial(stage_feed, feed) for feed in json_feeds.FEED_SCHEMAS)
    )
    return json_inference.stacked(*staged)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted records as JSON Lines, set up a warehouse over them, and list its tables."""
    workspace = Workspace(spark, "analytics")
    payloads, lines = _read_raw_feeds(spark, data_dir)

    def write_feed(source: str, parsed: DataFrame) -> None:
        records = accepted_records(parsed).select(json_feeds.FEED_SCHEMAS[source].names)
        records.write.json(workspace.path(source))

    run_concurrently(
        spark,
        lambda: write_feed("web", json_feeds.parse_payloads(payloads)),
        lambda: write_feed("engagement", json_feeds.parse_engagement_lines(lines)),
    )
    warehouse.set_up_warehouse(
        spark, workspace.path("web"), workspace.path("engagement"), workspace.database
    )
    return warehouse.table_inventory(spark, workspace.database)


def retail_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail CSV files, flag malformed lines, and rename columns to match the table."""
    archive = tables.retail_csv_lines(spark, data_dir)
    csv_dir = unpack_archive(archive, Workspace(spark, "ingest").path("retail"))
    return retail_csv.parse_lines(read_lines(spark, csv_dir)).withColumnsRenamed(
        RENAMED_COLUMNS
    )


def retail_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which retail CSV files would change an inferred schema."""
    return infer_column_types(tables.retail_csv_lines(spark, data_dir))
