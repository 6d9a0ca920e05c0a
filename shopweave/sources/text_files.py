"""Read directories of UTF-8 text files line by line, tagging each line with its file name.

A logical file may also be a ``file_name=<name>`` partition directory of part files.
:func:`unpack_archive` uses this layout so that a very large file is never written by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.sinks.files import rebalance_by_partition

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Read all lines under a path as ``file_name``, ``line_text`` and optionally ``file_path``."""
    extra_columns = ["_metadata.file_path"] if with_path else []
    return _select_line_columns(
        spark.read.options(**_READ_OPTIONS).text(path), *extra_columns
    )


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for the first non-empty line of each file."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    raw_lines = spark.read.options(**_READ_OPTIONS).text(path)
    lines = _select_line_columns(raw_lines, "_metadata.file_path", position).filter(
        "line_text != ''"
    )
    return lines.groupBy("file_path").agg(
        F.min_by("line_text", "place").alias("line_text")
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, in the format of :func:`read_lines`."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _select_line_columns(reader.text(input_dir))


def unpack_archive(
    lines: DataFrame, output_dir: str, extra_partition_columns: Sequence[str] = ()
) -> str:
    """Restore a table of archived lines as text files in a new directory and return its path.

    The output is partitioned by ``extra_partition_columns``, then by ``file_name``.
    """
    partition_columns = [*extra_partition_columns, "file_name"]
    writer = rebalance_by_partition(
        lines.select(*partition_columns, "line_text"), partition_columns
    ).write
    # Use CRLF line endings so that a trailing CR in the line's own text survives the round trip.
    writer.partitionBy(partition_columns).text(output_dir, lineSep="\r\n")
    return output_dir


def _select_line_columns(
    raw_lines: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    # Partition values are escaped twice: once in the directory name and again in the file URI.
    partition_value = _unescape(
        _unescape(F.substr(parent_dir, F.lit(len("file_name=") + 1)))
    )
    base_name = F.col("_metadata.file_name")
    # This runs for every line, so guard each expensive step with a cheap substring check.
    is_partitioned = path.contains("/file_name=") & parent_dir.startswith("file_name=")
    file_name = (
        F.when(
            is_partitioned, F.replace(partition_value, F.lit(_EMPTY_PARTITION_VALUE))
        )
        .when(base_name.contains("%"), _unescape(base_name))
        .otherwise(base_name)
    )
    line_text = F.expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return raw_lines.select(
        file_name.alias("file_name"), line_text.alias("line_text"), *extra_columns
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
