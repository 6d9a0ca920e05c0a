"""Tune scans, shuffles and joins based on input size."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.session import session_settings, clone_session
from shopweave.workspace import checkpoint

# Rows take up to 20x more space in a hash table or sort buffer than in Parquet.
_TASK_BYTES = 4 << 20
_TASK_ROWS = 250_000
_BROADCAST_BYTES = 16 << 20
_MAX_TASKS = 100_000
# Approximate row count at which a key is considered skewed, and the equivalent count in the sample.
_CROWD_ROWS, _CROWD_SAMPLED = 200_000, 50


def source_bytes(rows: DataFrame) -> int | None:
    """Return the total size in bytes of the sources of ``rows``, or None if it is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < 1 << 60 else None


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` is known to need more tasks than there are cores."""
    return _tasks(rows) is not None


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read``, scanning a large source in splits small enough to fit in task memory.

    A shuffle into more than 200 partitions buffers its entire input split. A scan takes its split
    size from the session that opened the files, but only at execution time. The files are therefore
    opened in a cloned session and shared through a global temp view, which leaves the caller's
    settings unchanged.
    """
    # The shuffle buffer holds each row once, whereas a reduce task keeps several hash tables.
    rows, split_bytes = read(spark), 4 * _TASK_BYTES
    is_cached = rows.storageLevel != StorageLevel.NONE
    if (
        is_cached
        or not is_large(rows)
        or spark._jconf.filesMaxPartitionBytes() <= split_bytes
    ):
        return rows
    read_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )
    view_name = f"source_{uuid.uuid4().hex}"
    read(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def in_ranges(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` by ``keys``, scaling the partition count with the input size.

    A grouping or window that includes the keys needs no further shuffle. Rows that share their
    leading keys are co-located, which greatly improves compression in both the shuffle and the
    output files. A skewed value in one key column is split by the next key column.
    """
    num_partitions = _tasks(rows)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )


def combine_by_range(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition ``rows`` with :func:`in_ranges`, then apply ``combine``.

    ``combine`` merges rows with equal keys and must be safe to apply repeatedly.

    When most keys are distinct, a map-side combine holds a whole file split in memory for no
    benefit. It is therefore applied only to skewed keys, which are detected by eagerly sampling
    large inputs. The sample affects only row placement, never the result.
    """
    if is_large(rows):
        key_hash = F.xxhash64(*keys)
        sample_counts = (
            rows.sample(_CROWD_SAMPLED / _CROWD_ROWS, seed=0).groupBy(key_hash).count()
        )
        if skewed_keys := sample_counts.filter(
            F.col("count") >= _CROWD_SAMPLED
        ).collect():
            is_skewed = key_hash.isin([hash_value for hash_value, _ in skewed_keys])
            rows = rows.filter(~is_skewed).unionByName(combine(rows.filter(is_skewed)))
    return combine(in_ranges(rows, keys))


def with_scaled_shuffle_partitions(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with the shuffle partition count scaled up for large inputs.

    Unlike an explicit repartition, this preserves map-side aggregation, and Spark still coalesces
    small partitions. The settings only take effect at execution time, so the result for a large
    input is checkpointed eagerly.
    """
    spark = rows.sparkSession
    required_partitions = _tasks(rows)
    if required_partitions is None:
        return transform(rows)
    num_partitions = str(max(required_partitions, spark._jconf.numShufflePartitions()))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
    }
    with session_settings(spark, settings):
        return checkpoint(transform(rows))


class CoPartitioner:
    """Co-partitions DataFrames so they can be joined ``within`` the partition id column ``task``.

    ``rows`` is counted eagerly. Each of the ``buckets``, which must be derived from ``key``, gets
    dedicated partitions in proportion to its row count. Rows with the same key are co-located
    unless the key is skewed, in which case the ``spread_by`` column salts them across all
    partitions of their bucket.
    """

    def __init__(
        self,
        rows: DataFrame,
        bucket: Column,
        buckets: Sequence[int],
        key: str,
        spread_by: str,
    ) -> None:
        skewed_key_hash = F.when(F.col("count") > _TASK_ROWS // 2, F.xxhash64(key))
        by_bucket = rows.groupBy(key).count().groupBy(bucket)
        bucket_stats = by_bucket.agg(
            F.sum("count"), F.collect_list(skewed_key_hash)
        ).collect()
        partitions_by_bucket = dict.fromkeys(buckets, 1) | {
            b: math.ceil(n / _TASK_ROWS) for b, n, _ in bucket_stats
        }
        partition_counts = [
            partitions_by_bucket.get(b, 0)
            for b in range(max(partitions_by_bucket, default=0) + 1)
        ]
        # Spark may reshuffle the sides of a join if they have only one partition.
        self._key = key
        self._spread_by = spread_by
        self._tasks = max(sum(partition_counts), 2)
        self._width = F.get(F.lit(partition_counts), bucket)
        self._first = F.get(F.lit([0, *accumulate(partition_counts)]), bucket)
        self._crowded = F.xxhash64(key).isin(
            [key_hash for *_, hashes in bucket_stats for key_hash in hashes]
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to exactly one of its key's partitions."""
        turn = F.when(self._crowded, F.hash(self._spread_by)).otherwise(
            F.hash(self._key)
        )
        return self._placed(rows, self._task(turn))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's partitions."""
        bucket_partitions = F.sequence(self._first, self._first + self._width - 1)
        key_partition = F.array(self._task(F.hash(self._key)))
        return self._placed(
            rows,
            F.explode(
                F.when(self._crowded, bucket_partitions).otherwise(key_partition)
            ),
        )

    def _task(self, turn: Column) -> Column:
        return self._first + F.pmod(turn, self._width)

    def _placed(self, rows: DataFrame, partition_id: Column) -> DataFrame:
        return (
            rows.withColumn("task", partition_id)
            .repartitionById(self._tasks, "task")
            .hint("merge")
        )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if its sources are within the broadcast threshold."""
    size_bytes = source_bytes(table)
    return (
        F.broadcast(table)
        if size_bytes is not None and size_bytes <= _BROADCAST_BYTES
        else table
    )


def _tasks(rows: DataFrame) -> int | None:
    """Return the task count for a large input, or None to defer to the session's settings."""
    num_tasks = min(math.ceil((source_bytes(rows) or 0) / _TASK_BYTES), _MAX_TASKS)
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )
