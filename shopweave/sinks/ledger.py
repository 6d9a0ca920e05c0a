"""Persistent batch tracking and change logs for incremental jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.operators.ranking import keep_latest
from shopweave.sinks.files import stage
from shopweave.storage import (
    make_folder,
    read_json_metadata,
    safe_file_name,
    write_json_metadata,
)


@dataclass(frozen=True)
class BatchLedger:
    """Track completed batches and their summary metrics."""

    spark: SparkSession
    folder: str

    def entry(self, batch: str) -> dict[str, Any] | None:
        """Return the ledger entry for a batch, or None if it has not completed."""
        return read_json_metadata(self.spark, self._path(batch))

    def record(self, batch: str, entry: dict[str, Any]) -> None:
        """Mark a batch as completed."""
        write_json_metadata(self.spark, self._path(batch), entry)

    def _path(self, batch: str) -> str:
        return f"{self.folder}/{safe_file_name(batch)}.json"


@dataclass(frozen=True)
class BatchLog:
    """A Parquet dataset with idempotent appends: rewriting a batch overwrites its earlier rows."""

    spark: SparkSession
    folder: str

    def write(self, batch: str, rows: DataFrame) -> DataFrame:
        """Write a batch and read its rows back."""
        return stage(rows, f"{self.folder}/{safe_file_name(batch)}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all batches. If ``schema`` is given, this also works on an empty log."""
        make_folder(self.spark, self.folder)
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(self.folder)


@dataclass(frozen=True)
class ChangeLog:
    """Track the latest row per key across numbered batches, as a snapshot plus recent changes.

    Batches are written to a ring buffer of ``span`` directories. The last batch of each cycle
    compacts the buffer into a new snapshot. Two snapshots alternate, so old history never builds up.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    span: int = 10

    def write(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch's changes. Batch IDs must be consecutive; the latest may be replayed."""
        batch_df = changes_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        cycle, slot = divmod(batch_id, self.span)
        self._ring.write(str(slot), batch_df)
        if slot == self.span - 1 and cycle not in self._snapshots():
            snapshot_dir = f"{self.folder}/snapshot_{cycle % 2}"
            stage(self._newest(), snapshot_dir)
            write_json_metadata(
                self.spark, f"{snapshot_dir}/_complete.json", {"turn": cycle}
            )

    def recent(self) -> DataFrame:
        """Return the changes from the last ``span`` batches, each with its ``batch_id``."""
        return self._ring.read(self.schema[:].add("batch_id", "long"))

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop("batch_id")

    @property
    def _ring(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/changes")

    def _snapshots(self) -> dict[int, str]:
        paths = (f"{self.folder}/snapshot_{index}" for index in (0, 1))
        markers = {
            path: read_json_metadata(self.spark, f"{path}/_complete.json")
            for path in paths
        }
        return {marker["turn"]: path for path, marker in markers.items() if marker}

    def _newest(self) -> DataFrame:
        rows = self.recent()
        if snapshots := self._snapshots():
            latest_snapshot_dir = snapshots[max(snapshots)]
            rows = rows.union(
                self.spark.read.schema(rows.schema).parquet(latest_snapshot_dir)
            )
        return keep_latest(rows, self.keys, ["batch_id"])
