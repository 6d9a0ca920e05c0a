"""Upserts into plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators.joins import semi_join, anti_join
from shopweave.sinks import catalog
from shopweave.sinks.files import stage
from shopweave.storage import read_json_metadata, write_json_metadata

Partitions = set[str | None]


@dataclass(frozen=True)
class KeyedTable:
    """An existing catalog table that is upserted by key, rewriting only the affected partitions.

    The new partition contents are staged in ``pending_dir`` before the table is modified. If the
    job fails mid-swap, the next read or upsert completes the swap, so no rows are lost. Only one
    writer is supported at a time. The partition column, if any, must be a string column; if it
    has high cardinality, also include it in ``cluster_by`` to limit the number of files.
    """

    spark: SparkSession
    name: str
    keys: Sequence[str]
    pending_dir: str
    partition: str | None = None
    cluster_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Complete any interrupted swap, then read the table."""
        self._publish_pending()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert ``changes_df``, replacing all rows with the same key. Matching is null-safe."""
        target_df = self.read()
        if target_df.isEmpty():
            self._overwrite(changes_df)
            return
        # Staged files have a known size, so Spark can broadcast a small batch and avoid a shuffle.
        changes_df = stage(changes_df, f"{self.pending_dir}/changes")
        delete_only_partitions: Partitions = set()
        if self.partition:
            upsert_partitions, delete_only_partitions = self._affected_partitions(
                target_df, changes_df
            )
            if not upsert_partitions:
                return
            target_df = self._within(
                target_df, upsert_partitions | delete_only_partitions
            )
        merged_df = anti_join(target_df, changes_df, self.keys).unionByName(changes_df)
        staged_df = stage(merged_df, self._pending_rows)
        if delete_only_partitions:
            remaining_df = (
                self._within(staged_df, delete_only_partitions)
                .select(self.partition)
                .distinct()
            )
            delete_only_partitions -= {value for (value,) in remaining_df.collect()}
        write_json_metadata(
            self.spark,
            self._note,
            {"published": False, "emptied": list(delete_only_partitions)},
        )
        self._publish_pending()

    @property
    def _pending_rows(self) -> str:
        return f"{self.pending_dir}/rows"

    @property
    def _note(self) -> str:
        return f"{self._pending_rows}/_swap.json"

    def _publish_pending(self) -> None:
        swap_state = read_json_metadata(self.spark, self._note)
        if swap_state is None or swap_state["published"]:
            return
        schema = self.spark.table(self.name).schema
        self._overwrite(self.spark.read.schema(schema).parquet(self._pending_rows))
        for value in swap_state["emptied"]:
            catalog.truncate_partition(self.spark, self.name, {self.partition: value})
        write_json_metadata(self.spark, self._note, {"published": True})

    def _overwrite(self, rows: DataFrame) -> None:
        if self.partition:
            catalog.replace_partitions(rows, self.name, self.cluster_by)
        else:
            catalog.replace_contents(rows, self.name)

    def _affected_partitions(
        self, target_df: DataFrame, changes_df: DataFrame
    ) -> tuple[Partitions, Partitions]:
        """Return the partitions that receive rows, and those that only have rows moved out."""
        affected_df = changes_df.select(self.partition, F.lit(True).alias("receives"))
        if self.partition not in self.keys:
            matched_df = semi_join(target_df, changes_df, self.keys)
            affected_df = affected_df.union(
                matched_df.select(self.partition, F.lit(False))
            )
        partition_rows = affected_df.distinct().collect()
        upsert_partitions = {
            value for value, has_upserts in partition_rows if has_upserts
        }
        return (
            upsert_partitions,
            {value for value, _ in partition_rows} - upsert_partitions,
        )

    def _within(self, rows: DataFrame, partitions: Partitions) -> DataFrame:
        partition_col = F.col(self.partition)
        predicate = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return rows.filter(
            predicate | partition_col.isNull() if None in partitions else predicate
        )
