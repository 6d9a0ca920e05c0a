"""Read and write Parquet and CSV directories."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shopweave.session import session_settings

# Standard CSV that round-trips any string: quotes are doubled, backslashes are literal,
# and whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

log = logging.getLogger(__name__)


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns into evenly sized tasks.

    Large partitions are split. A small partition is written as one file rather than one per task,
    unless it hashes to the same shuffle partition as a large one.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each task keeps a file open per output partition, up to a limit.

    Without it, each task first sorts all of its rows by partition, which may spill to disk.
    """
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "32"})


def overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the whole target, regardless of the session's mode."""
    writer = rebalance_by_partition(rows, partition_by).write.mode("overwrite")
    return writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)


def stage(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet directory and read it back, truncating the lineage for later steps."""
    overwrite_writer(rows, partition_by).parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # Restore the column order, since Spark reads partition columns back last.
    return staged_df.select(rows.columns) if partition_by else staged_df


def quarantine_rows(rows: DataFrame, path: str, description: str) -> None:
    """Overwrite a Parquet directory with rows that need review, and warn if there are any."""
    if count := stage(rows, path).count():
        log.warning("%d %s, see %s", count, description, path)


def export_csv(
    rows: DataFrame, path: str, single_file: bool = False, rows_per_file: int = 250_000
) -> None:
    """Overwrite a directory with CSV files that include headers. Timestamps are written in UTC.

    Multiline CSV is not splittable, so each file is capped at ``rows_per_file`` rows.
    ``single_file`` runs the export in one task and is only suitable for small outputs.
    """
    writer = overwrite_writer(rows.repartition(1) if single_file else rows)
    writer = writer.option("maxRecordsPerFile", 0 if single_file else rows_per_file)
    writer.options(**_CSV_DIALECT, lineSep="\n").csv(path)


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool,
    keep_empty: bool = True,
) -> DataFrame:
    """Read CSV written by :func:`export_csv`, failing on any malformed record.

    With ``keep_empty``, a quoted empty field is an empty string and only an unquoted one is null.
    With ``multiline``, fields may contain line breaks, but files cannot be split across tasks.
    """
    options = {"multiLine": multiline, "enforceSchema": False, "mode": "FAILFAST"}
    if keep_empty:
        # The reader substitutes nullValue for unquoted empty fields, then treats matches as null.
        options["nullValue"] = uuid.uuid4().hex
    return spark.read.schema(schema).options(**_CSV_DIALECT, **options).csv(path)
