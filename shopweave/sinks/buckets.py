"""Hash-bucketed datasets, so each batch reads and rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.sinks.files import rebalance_by_partition, concurrent_output_writers
from shopweave.sinks.ledger import BatchLedger
from shopweave.storage import read_json_metadata, write_json_metadata

# Enough for a few gigabytes. Use about one bucket per 500 MB of expected eventual data size.
DEFAULT_BUCKETS = 16

StateTransform = Callable[[DataFrame], DataFrame]


class MissingState(ValueError):
    """Raised when a table has rows not tracked by its state, which a merge would corrupt."""


class BucketedState:
    """Named Parquet datasets that share a bucketing key and are committed atomically.

    Each bucket has two slots. Changes are written once, to the inactive slots, and become visible
    when :meth:`commit` records those slots in a manifest, so a failure at any point leaves the
    previous state intact. The first commit fixes the bucket count. Only one writer is supported
    at a time, and it must write every dataset of a bucket before committing that bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        key: Column,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark, self._folder = spark, state_dir
        self._ledger = BatchLedger(spark, f"{state_dir}/merged")
        empty_manifest = {
            "version": 0,
            "batch": None,
            "slots": [None] * buckets,
            "schemas": {},
        }
        manifests = filter(
            None,
            (read_json_metadata(spark, self._manifest_path(index)) for index in (0, 1)),
        )
        self._manifest = max(
            manifests, key=itemgetter("version"), default=empty_manifest
        )
        self.all_buckets = range(len(self._manifest["slots"]))
        self.bucket = F.pmod(F.xxhash64(key), F.lit(len(self.all_buckets))).cast("int")

    def claim(self, table: str) -> None:
        """Check that the table has only rows derived from this state, and initialize new state."""
        table_df = self._spark.table(table)
        is_new = self._manifest["version"] == 0
        if (is_new or "bucket" not in table_df.columns) and not table_df.isEmpty():
            raise MissingState(
                f"{table} has rows that were not built with {self._folder}"
            )
        if is_new:
            self.commit([])

    def __contains__(self, name: str) -> bool:
        """Return whether a dataset with this name exists."""
        return name in self._manifest["schemas"]

    def holds(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return batch == self._manifest["batch"] or self._ledger.entry(batch) is not None

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct IDs of the buckets that the rows hash to."""
        return sorted(
            bucket for (bucket,) in rows.select(self.bucket).distinct().collect()
        )

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read a dataset's committed rows from the given buckets (all buckets by default)."""
        slots = self._manifest["slots"]
        bucket_ids = self.all_buckets if buckets is None else buckets
        return self._read(
            name, {b: slots[b] for b in bucket_ids if slots[b] is not None}
        )

    def write(
        self, name: str, rows: DataFrame, buckets: Sequence[int], cluster: bool = True
    ) -> DataFrame:
        """Stage ``rows`` as the next version of these buckets and read them back.

        If the rows are already clustered by bucket, pass ``cluster=False`` to avoid a shuffle.
        """
        self._manifest["schemas"][name] = rows.schema.jsonValue()
        bucketed_df = rows.withColumns({"bucket": self.bucket, "is_row": F.lit(True)})
        bucketed_df = rebalance_by_partition(bucketed_df, ["bucket"] if cluster else ())
        observation = Observation()
        self._overwrite(
            name,
            bucketed_df.observe(observation, F.collect_set("bucket").alias("buckets")),
        )
        if empty_buckets := sorted(set(buckets).difference(observation.get["buckets"])):
            self._blank(name, empty_buckets)
        inactive_slots = self._idle_slots()
        return self._read(name, {bucket: inactive_slots[bucket] for bucket in buckets})

    def extend(
        self,
        name: str,
        rows: DataFrame,
        buckets: Sequence[int],
        compact: StateTransform | None = None,
    ) -> DataFrame:
        """:meth:`write` the union of committed and new rows, applying ``compact`` if given."""
        if compact:
            return self.write(
                name, compact(self.with_committed(name, rows, buckets)), buckets
            )
        new_df = rebalance_by_partition(
            rows.withColumn("bucket", self.bucket), ["bucket"]
        ).drop("bucket")
        return self.write(
            name, self.with_committed(name, new_df, buckets), buckets, cluster=False
        )

    def with_committed(
        self, name: str, rows: DataFrame, buckets: Sequence[int]
    ) -> DataFrame:
        """Union the committed rows of these buckets, if any, with ``rows``."""
        return self.read(name, buckets).unionByName(rows) if name in self else rows

    def commit(self, buckets: Sequence[int], batch: str | None = None) -> None:
        """Commit the staged writes to these buckets and record the batch in the same manifest."""
        manifest = self._manifest
        if manifest["batch"] is not None:
            self._ledger.record(manifest["batch"], {"version": manifest["version"]})
        for bucket in buckets:
            manifest["slots"][bucket] = int(manifest["slots"][bucket] == 0)
        manifest.update(version=manifest["version"] + 1, batch=batch)
        write_json_metadata(
            self._spark, self._manifest_path(manifest["version"] % 2), manifest
        )

    def purge(self, buckets: Sequence[int], filter_rows: StateTransform) -> None:
        """Filter these buckets in every dataset, commit, then clear the slots with the old data."""
        names = list(self._manifest["schemas"])
        if not (names and buckets):
            return
        for name in names:
            self.write(
                name, filter_rows(self.read(name, buckets)), buckets, cluster=False
            )
        self.commit(buckets)
        for name in names:
            self._blank(name, buckets)

    def _idle_slots(self) -> list[int]:
        return [int(slot == 0) for slot in self._manifest["slots"]]

    def _overwrite(self, name: str, bucketed_df: DataFrame) -> None:
        output_df = bucketed_df.withColumn(
            "slot", F.get(F.lit(self._idle_slots()), "bucket")
        )
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", compression="zstd"
        )
        with concurrent_output_writers(output_df.sparkSession):
            writer.parquet(f"{self._folder}/{name}", "overwrite", ["bucket", "slot"])

    def _blank(self, name: str, buckets: Sequence[int]) -> None:
        """Clear the inactive slots. Each needs a placeholder row, or dynamic overwrite skips it."""
        bucket_col = F.explode(F.lit(list(buckets))).alias("bucket")
        placeholder_df = self._spark.range(1, numPartitions=1).select(bucket_col)
        self._overwrite(name, placeholder_df.withColumn("is_row", F.lit(False)))

    def _read(self, name: str, slots: dict[int, int]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schemas"][name]).add(
            "is_row", "boolean"
        )
        paths = [
            f"{self._folder}/{name}/bucket={b}/slot={slot}" for b, slot in slots.items()
        ]
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .filter("is_row")
            .drop("is_row")
        )

    def _manifest_path(self, index: int) -> str:
        return f"{self._folder}/manifest_{index}.json"
