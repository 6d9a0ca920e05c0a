"""File layout statistics for detecting partition skew and small files in published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_sizes(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return file count, bytes, row count and row share per partition of a file-based table.

    No data columns are read.
    """
    files = table.groupBy(
        *partition_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    partitions = files.groupBy(*partition_by).agg(
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
        F.sum("count").alias("row_count"),
    )
    return partitions.withColumn(
        "row_share", F.col("row_count") / table.groupBy().count().scalar()
    )
