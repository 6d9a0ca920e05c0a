"""Ingest the two JSON feeds, parsing each once into accepted records and quarantined rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.plans.customer.engagement import RECORD_MEASURES
from shopweave.schemas import ENGAGEMENT_RECORD, WEB_RECORD
from shopweave.session import run_concurrently
from shopweave.sinks.files import quarantine_rows
from shopweave.sources.json_records import (
    accepted_records,
    bodies_to_units,
    lines_to_units,
    parse_units,
    split_record_units,
    rejected_units,
)
from shopweave.sources.payloads import (
    failed_calls,
    land_payloads,
    land_records,
    read_landed,
    read_landed_records,
    successful_calls,
)
from shopweave.sources.text_files import read_lines
from shopweave.workspace import materialize

# Sort key that orders the records from ingest_web by delivery.
JSON_DELIVERY_ORDER = ("delivery", "unit_no", "element_no")

FEED_SCHEMAS = {"web": WEB_RECORD, "engagement": ENGAGEMENT_RECORD}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each unit of the successful API calls into web records, or mark it as rejected."""
    return parse_units(bodies_to_units(successful_calls(payloads)), WEB_RECORD)


def parse_engagement_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into engagement records, or mark it as rejected."""
    return parse_units(lines_to_units(lines), ENGAGEMENT_RECORD)


def web_rejects(parsed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return rejected units and failed API calls, with the reason and the raw text for replay."""
    failed = failed_calls(payloads)
    return rejected_units(parsed).select(failed.columns).union(failed)


def land_web(payloads: DataFrame, landing_dir: str, work_dir: str) -> DataFrame:
    """Overwrite the landing directory with the records parsed from the payloads and return them.

    The output is plain JSON Lines, one record per line, so an external table can read it directly.
    ``work_dir`` stores the unparsed ``bodies`` and the ``quarantine``.
    """
    land_payloads(payloads, f"{work_dir}/bodies")
    parsed = _parse_files(payloads.sparkSession, f"{work_dir}/bodies")
    records = accepted_records(parsed)
    rejects = web_rejects(parsed, payloads)
    run_concurrently(
        payloads.sparkSession,
        lambda: land_records(records, landing_dir),
        lambda: quarantine_rows(
            rejects, f"{work_dir}/quarantine/web", "failed or unreadable units"
        ),
    )
    return records


def ingest_web(
    spark: SparkSession, landing_dir: str, work_dir: str, whole_files: bool = False
) -> DataFrame:
    """Read web records from a landing directory written by :func:`land_web` or another tool."""
    if (records := read_landed_records(spark, landing_dir)) is not None:
        return records
    parsed = _parse_files(spark, landing_dir, whole_files)
    quarantine_rows(
        rejected_units(parsed), f"{work_dir}/quarantine/web", "unreadable web units"
    )
    return accepted_records(parsed)


def _parse_files(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    return materialize(
        parse_units(bodies_to_units(read_landed(spark, path, whole_files)), WEB_RECORD)
    )


def ingest_engagement(
    spark: SparkSession, source_dir: str, quarantine_dir: str
) -> DataFrame:
    """Read JSON Lines engagement records with their ``file_name``, quarantining invalid lines."""
    parsed = materialize(parse_engagement_lines(read_lines(spark, source_dir)))
    rejects = rejected_units(parsed).select("file_name", "reason", "raw_text")
    quarantine_rows(rejects, quarantine_dir, "unreadable engagement lines")
    return accepted_records(parsed)


def salvaged_records(rejects: DataFrame, schema: StructType) -> DataFrame:
    """Recover valid records from quarantined arrays, with their array position in ``place``.

    A single type mismatch rejects an entire array, even if its other records are valid.
    """
    record_units = split_record_units(rejects.filter("reason = 'wrong_type'"))
    return accepted_records(parse_units(record_units, schema)).drop("element_no")


def all_rejects(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return both feeds' failed calls and rejected units, with ``source`` and ``source_id``."""
    web = web_rejects(parse_payloads(payloads), payloads)
    return _union_feeds(
        web, rejected_units(parse_engagement_lines(lines)), "reason", "raw_text"
    )


def all_units(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all units of both feeds, unparsed, with ``source`` and ``source_id``."""
    return _union_feeds(
        bodies_to_units(successful_calls(payloads)), lines_to_units(lines), "raw_text"
    )


def _union_feeds(web: DataFrame, engagement: DataFrame, *columns: str) -> DataFrame:
    return web.selectExpr(
        "'web' AS source", "payload_id AS source_id", "unit_no", *columns
    ).union(engagement.selectExpr("'engagement'", "line_id", "unit_no", *columns))


def summarize_web(records: DataFrame) -> DataFrame:
    """Return one flat row per ingested web record, numbered within its payload.

    Each payload comes from a single column value, which bounds the size of its window partition.
    """
    payload_window = Window.partitionBy("payload_id").orderBy("unit_no", "element_no")
    return records.select(
        "payload_id",
        F.row_number().over(payload_window).alias("record_no"),
        "customer_id",
        "name",
        "region",
        "signup_date",
        "contact.email",
        "contact.phone",
        "contact.address.*",
        "preferences.newsletter",
        F.array_size("preferences.channels").alias("channel_count"),
        F.array_size("transactions").alias("txn_count"),
        F.array_max("transactions.amount").alias("max_amount"),
    )


def summarize_engagement(records: DataFrame) -> DataFrame:
    """Return one flat row per ingested engagement record."""
    return records.selectExpr(
        "file_name",
        "customer_id",
        "loyalty.tier AS loyalty_tier",
        "loyalty.points AS loyalty_points",
        "loyalty.last_updated AS loyalty_last_updated",
        "array_size(sessions) AS session_count",
        f"coalesce({RECORD_MEASURES['total_engagement_sec']}, 0L) AS duration_sec",
        f"coalesce({RECORD_MEASURES['page_views']}, 0L) AS page_count",
    )
