"""Compact the small files that appends create in a partitioned table."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopweave.sinks import catalog
from shopweave.sinks.files import stage, concurrent_output_writers
from shopweave.storage import read_json_metadata, write_json_metadata

# Adjacent rows tend to be similar and compress well together, so shuffle them in contiguous runs.
_RUN_ROWS = 64

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableCompactor:
    """Compact a partitioned Parquet table, preserving its name, schema, partitions and rows.

    A partition with multiple files smaller than half of ``target_bytes`` is rewritten into files of
    about the target size. The whole partition is rewritten, since Spark can only replace files by
    overwriting. Rows are staged in ``pending_dir`` until the overwrite completes, so no data is lost
    if a run is killed mid-swap: the next run completes the swap. Nothing else may write to the
    table until then.
    """

    spark: SparkSession
    table: str
    pending_dir: str
    target_bytes: int = 128 << 20
    partitions_per_step: int = 32

    def run(self) -> DataFrame:
        """Compact all fragmented partitions and return the table."""
        for num_partitions in self.steps():
            log.info("compacted %d partitions of %s", num_partitions, self.table)
        return self.spark.table(self.table)

    def steps(self) -> Iterator[int]:
        """Compact partitions in batches, yielding each batch size. Safe to stop between batches."""
        self._publish_pending()
        sizes_df = self.file_sizes().withColumn("label", self._label)
        fragmented = sizes_df.filter("small_files > 1").collect()
        for start in range(0, len(fragmented), self.partitions_per_step):
            batch = fragmented[start : start + self.partitions_per_step]
            self._prepare(batch)
            self._publish_pending()
            yield len(batch)

    def file_sizes(self) -> DataFrame:
        """Return ``files``, ``bytes`` and ``small_files`` per partition, ignoring empty files."""
        files_df = self.spark.table(self.table).select(
            *self._partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        files_by_partition = files_df.distinct().groupBy(self._partition_by)
        return files_by_partition.agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.count_if(2 * F.col("file_size") < self.target_bytes).alias("small_files"),
        )

    @property
    def _partition_by(self) -> list[str]:
        return catalog.partition_columns(self.spark, self.table)

    @property
    def _label(self) -> Column:
        return F.to_json(F.struct(*self._partition_by))

    @property
    def _note(self) -> str:
        return f"{self.pending_dir}/swap.json"

    def _prepare(self, partitions: Sequence[Row]) -> None:
        files_per_partition = {
            part.label: math.ceil(part.bytes / self.target_bytes) for part in partitions
        }
        rows = self.spark.table(self.table).filter(
            self._label.isin(list(files_per_partition))
        )
        stage(rows, f"{self.pending_dir}/rows")
        write_json_metadata(self.spark, self._note, files_per_partition)

    def _publish_pending(self) -> None:
        """Publish any staged rows using one task per output file, then clear the staged copy."""
        table_df = self.spark.table(self.table)
        staging_dir = f"{self.pending_dir}/rows"
        if files_per_partition := read_json_metadata(self.spark, self._note):
            staged_df = self.spark.read.schema(table_df.schema).parquet(staging_dir)
            file_counts = list(files_per_partition.values())
            partition_index = (
                F.array_position(F.lit(list(files_per_partition)), self._label).cast(
                    "int"
                )
                - 1
            )
            offset, num_files = (
                F.get(F.lit(n), partition_index)
                for n in ([0, *accumulate(file_counts)], file_counts)
            )
            run_index = F.floor(F.col("_metadata.row_index") / _RUN_ROWS)
            salt = F.hash("_metadata.file_name") + run_index
            repartitioned_df = staged_df.repartitionById(
                sum(file_counts), offset + F.pmod(salt, num_files).cast("int")
            )
            with concurrent_output_writers(self.spark):
                catalog.replace_partitions(repartitioned_df, self.table)
            write_json_metadata(self.spark, self._note, {})
        stage(table_df.limit(0), staging_dir)
