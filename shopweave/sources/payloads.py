"""Fetch raw web API responses, land them as files and read them back."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.functions.text import is_blank
from shopweave.schemas import PAYLOAD, require_schema
from shopweave.sinks.files import overwrite_writer
from shopweave.storage import read_json_metadata, write_json_metadata
from shopweave.workspace import checkpoint

HTTP_OK = 200

_LANDING_MARKER = "_landing.json"
_RECORDS_MARKER = "_records.json"
_LANDING_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # By default the reader rejects bodies longer than 20 million characters.
    "maxStringLen": str(2**31 - 1),
}


def fetch_payloads(calls: DataFrame, timeout_sec: float = 10) -> DataFrame:
    """Fetch each (``payload_id``, ``url``) on the executors and return the payloads.

    Calls without a readable response have a null status. Responses are checkpointed, so reusing
    the result does not repeat the requests.
    """

    def fetch_url(url: str) -> tuple[int | None, str | None]:
        try:
            with urlopen(url, timeout=timeout_sec) as response:
                return response.status or HTTP_OK, response.read().decode("utf-8-sig")
        except HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException, UnicodeDecodeError):
            return None, None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for payload_id, url in batch.itertuples(index=False):
                pulled_at = datetime.now(timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame(
                    [(payload_id, pulled_at, *fetch_url(url))], columns=PAYLOAD.names
                )

    return checkpoint(
        calls.select("payload_id", "url").mapInPandas(fetch_partition, PAYLOAD)
    )


def successful_calls(payloads: DataFrame) -> DataFrame:
    """Return the calls with HTTP status 200."""
    return payloads.where(F.col("http_status") == HTTP_OK)


def failed_calls(payloads: DataFrame) -> DataFrame:
    """Return one rejected unit per call with a null or non-200 status, even if its body is valid."""
    return payloads.where(~F.col("http_status").eqNullSafe(HTTP_OK)).selectExpr(
        "payload_id", "1 AS unit_no", "'http_error' AS reason", "body AS raw_text"
    )


def land_payloads(payloads: DataFrame, landing_dir: str) -> None:
    """Overwrite the landing directory with the raw UTF-8 bodies of successful calls.

    One file per call would create too many small files, so each output line holds one unmodified
    body along with its payload ID and fetch timestamp.
    """
    calls = successful_calls(require_schema(payloads, PAYLOAD, "payloads")).select(
        PAYLOAD.names
    )
    overwrite_writer(calls).options(**_LANDING_OPTIONS).json(landing_dir)
    write_json_metadata(
        payloads.sparkSession,
        f"{landing_dir}/{_LANDING_MARKER}",
        {"layout": "body_per_line"},
    )


def land_records(records: DataFrame, landing_dir: str) -> None:
    """Overwrite the landing directory with JSON Lines records and save their schema as metadata."""
    overwrite_writer(records).options(**_LANDING_OPTIONS).json(landing_dir)
    write_json_metadata(
        records.sparkSession,
        f"{landing_dir}/{_RECORDS_MARKER}",
        records.schema.jsonValue(),
    )


def read_landed_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Read records written by :func:`land_records`, or return None if there is no saved schema."""
    schema_json = read_json_metadata(spark, f"{path}/{_RECORDS_MARKER}")
    reader = spark.read.options(**_LANDING_OPTIONS, mode="FAILFAST")
    return reader.json(path, StructType.fromJson(schema_json)) if schema_json else None


def read_landed(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read landed bodies as ``payload_id``, ``body`` and ``delivery``, an arrival-order sort key.

    The path holds either the output of :func:`land_payloads` or plain JSON Lines files landed by
    another tool, where later files and later lines are treated as newer. ``whole_files`` reads each
    plain file as a single body, which is required for pretty-printed arrays.
    """
    if read_json_metadata(spark, f"{path}/{_LANDING_MARKER}"):
        landed = (
            spark.read.schema(PAYLOAD)
            .options(**_LANDING_OPTIONS, mode="FAILFAST")
            .json(path)
        )
        return landed.selectExpr(
            "payload_id", "struct(pulled_at, payload_id) AS delivery", "body"
        )
    bodies = spark.read.text(path, wholetext=whole_files).select(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("payload_id"),
        F.col("value").alias("body"),
    )
    arrival_order = F.struct(
        "file_modification_time", "file_path", "file_block_start", "payload_id"
    )
    return bodies.where(~is_blank("body")).select(
        "payload_id", arrival_order.alias("delivery"), "body"
    )
