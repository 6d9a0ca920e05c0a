"""Shuffle many small records as compressed binary blocks (parcels), one per batch and bucket.

Spark's per-row overhead outweighs a record of a few numbers, so records for the same bucket are
serialized into one row. They are transposed into byte planes so that unused bits compress well.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shopweave.llm.arrays import (
    flatten_bytes,
    from_bytes,
    lengths_to_offsets,
    argsort_by_columns,
    runs,
)
from shopweave.llm.batches import map_partitions

SCHEMA = "bucket int, parcel binary"


def pack(records: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Bucket records by equal ranges of their 64-bit hashes and compress them into parcels."""
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int32)
    order = argsort_by_columns(bucket_ids)
    rows = records.take(order).view(np.uint8).reshape(len(records), records.itemsize)
    starts, sizes = runs(bucket_ids[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    parcels = [
        compress(rows[start : start + size].T.copy())
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "parcel": pa.array(parcels, pa.binary())}
    )


def pack_plain(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into uncompressed parcels, since text gains little from byte transposition."""
    order = argsort_by_columns(bucket_ids)
    starts, sizes = runs(bucket_ids[order])
    data = records.take(order).view(np.uint8)
    offsets = lengths_to_offsets(sizes) * records.itemsize
    unique_ids = bucket_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"bucket": unique_ids, "parcel": from_bytes(data, offsets, pa.binary())}
    )


def unpack_plain(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records from parcels produced by :func:`pack_plain`."""
    return flatten_bytes(parcels["parcel"].combine_chunks())[0].view(dtype)


def map_buckets(
    parcels: DataFrame,
    buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle each bucket to its own partition and apply ``func`` to its decompressed records."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(decompress(parcel.as_buffer()), np.uint8).reshape(
                dtype.itemsize, -1
            )
            for parcel in bucket["parcel"]
        ]
        return pa.table(func(np.hstack(planes).T.copy().view(dtype).ravel()))

    return map_partitions(
        parcels.repartitionById(buckets, "bucket"), process_bucket, schema
    )
