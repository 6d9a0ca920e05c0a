"""Readers for the source tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave import schemas
from shopweave.operators.sizing import read_in_small_splits


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return schemas.require_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), schema, name
    )


def web_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web API customer records, with their ``record_id`` and ``pulled_at``."""
    return _read(spark, data_dir, "web_customers", schemas.WEB_DELIVERY)


def engagement_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read session and loyalty records, with their ``record_id`` and ``landed_at``."""
    return _read(spark, data_dir, "engagement_logs", schemas.ENGAGEMENT_DELIVERY)


def retail_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice lines, with their source ``extract_name``."""
    return read_in_small_splits(
        spark,
        lambda session: _read(
            session, data_dir, "retail_extracts", schemas.RETAIL_SOURCE
        ),
    )


def web_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web API responses, one row per call."""
    return _read(spark, data_dir, "web_payloads", schemas.PAYLOAD)


def engagement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of engagement JSON Lines files, one row per line."""
    return _read(spark, data_dir, "engagement_lines", schemas.ARCHIVED_LINE)


def retail_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of retail CSV files, one row per line."""
    return _read(spark, data_dir, "retail_csv_lines", schemas.ARCHIVED_LINE)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer erasure requests, with their request timestamps."""
    return _read(spark, data_dir, "erasure_requests", schemas.ERASURE_REQUEST)


def stream_records(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory or its subdirectories."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(schema).parquet(input_dir)


def split_by_delivery(
    records: DataFrame, timestamp_column: str, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split records into those delivered before the cutoff date and those on or after it."""
    is_before_cutoff = F.col(timestamp_column) < F.lit(cutoff_date.isoformat()).cast(
        "timestamp_ntz"
    )
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)
