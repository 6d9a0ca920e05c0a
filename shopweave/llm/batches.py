"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.workspace import distribute_package

# Vectorized code needs tens of bytes of working memory per input byte.
BATCH_BYTES = 2 << 20


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``BATCH_BYTES``. An oversized row gets its own slice."""
    if batch.nbytes <= BATCH_BYTES or len(batch) == 1:
        yield batch
        return
    num_slices = min(len(batch), batch.nbytes // BATCH_BYTES + 1)
    offsets = np.arange(num_slices + 1) * len(batch) // num_slices
    for start, end in zip(offsets, offsets[1:]):
        yield from split_batch(batch[start:end])
    # Workers are reused, and the next task may need this memory outside Arrow's pool.
    pa.default_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        return pa.concat_arrays([func(*chunk.columns) for chunk in split_batch(batch)])

    distribute_package(spark)
    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each non-empty batch. It may return any number of rows."""
    return flat_map_batches(df, lambda batch: [func(batch)], schema)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` returns an iterable of batches."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in split_batch(batch):
                yield from func(chunk)

    distribute_package(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_partitions(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition. The caller must bound the partition size."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            yield from func(pa.Table.from_batches(non_empty_batches)).to_batches()
            pa.default_memory_pool().release_unused()

    distribute_package(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must bound the group size."""

    def apply(group: pa.Table) -> pa.Table:
        with _defer_memory_cleanup():
            return func(group)

    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_groups`, but ``func`` receives the matching groups of both DataFrames."""

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        with _defer_memory_cleanup():
            return func(left_group, right_group)

    distribute_package(left_df.sparkSession)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(apply, schema)


@contextmanager
def _defer_memory_cleanup() -> Iterator[None]:
    """Pause garbage collection for a block whose many allocations are all freed on exit."""
    # Freeing one large array makes the allocator retain its pages instead of requesting new ones.
    np.empty(4 * BATCH_BYTES, np.uint8)
    gc_was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if gc_was_enabled:
            gc.enable()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)
