"""Range-partition suffixes so that each bucket holds a contiguous range of the suffix array.

Input rows are *excerpts*: a text fragment, its ``doc_id`` and position (``place``), and the start
offsets of its ``suffixes``. The output is packed into parcels, because Spark's per-row overhead
exceeds the cost of sorting a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm import arrays, parcels
from shopweave.llm.batches import BATCH_BYTES, flat_map_batches
from shopweave.workspace import Materializer

_SAMPLES_PER_BUCKET = 64


def make_suffix_dtype(width: int) -> np.dtype:
    """Return the dtype of a suffix record: its leading bytes (``head``) and its location.

    The record's raw bytes serve as the range partitioning key.
    """
    return np.dtype([("head", f"V{width}"), ("doc_id", ">i8"), ("place", ">i8")])


def compute_range_bounds(
    excerpts: DataFrame, width: int, bucket_size: int, store: Materializer
) -> np.ndarray:
    """Sample suffixes to get the buckets' sorted lower bounds. Only the bounds reach the driver."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for suffixes, _ in _iter_suffixes(batch, width):
            yield parcels.pack_plain(suffixes, np.arange(len(suffixes)))

    num_samples = F.floor(
        F.size("suffixes") * (_SAMPLES_PER_BUCKET / bucket_size) + F.rand(0)
    )
    sampled = excerpts.withColumn("draws", num_samples.cast("int")).filter("draws > 0")
    sampled = sampled.withColumn("suffixes", F.slice(F.shuffle("suffixes"), 1, "draws"))
    sorted_keys = store(
        flat_map_batches(sampled, extract_keys, parcels.SCHEMA).select("parcel")
    ).orderBy("parcel")
    is_bound = (
        F.monotonically_increasing_id() % min(_SAMPLES_PER_BUCKET, bucket_size) == 0
    )
    bound_bytes = b"".join(key for (key,) in sorted_keys.filter(is_bound).collect())
    return np.sort(np.frombuffer(bound_bytes, f"S{make_suffix_dtype(width).itemsize}"))


def range_partition_suffixes(
    excerpts: DataFrame, width: int, bounds: np.ndarray, buckets: range
) -> DataFrame:
    """Return one partition of parcels per requested bucket (see :func:`compute_range_bounds`)."""
    bucket_offset = min(buckets.start, 1)
    bounds = bounds[buckets.start - bucket_offset : buckets.stop]
    bound_prefixes = bounds.astype("S8").view(">u8").astype(np.uint64)
    min_prefix = bound_prefixes[0] if bucket_offset else 0
    max_prefix = (
        bound_prefixes[-1] if len(bounds) == bucket_offset + len(buckets) else 2**64 - 1
    )

    def assign_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for suffixes, prefixes in _iter_suffixes(batch, width, min_prefix, max_prefix):
            bucket_ids = np.searchsorted(bound_prefixes, prefixes)
            ties = np.flatnonzero(
                np.append(bound_prefixes, np.uint64(0))[bucket_ids] == prefixes
            )
            bucket_ids[ties] = np.searchsorted(
                bounds, suffixes.view(bounds.dtype)[ties], "right"
            )
            in_range = np.flatnonzero(
                (bucket_ids >= bucket_offset)
                & (bucket_ids < bucket_offset + len(buckets))
            )
            yield parcels.pack_plain(
                suffixes.take(in_range), bucket_ids[in_range] - bucket_offset
            )

    return flat_map_batches(excerpts, assign_buckets, parcels.SCHEMA).repartitionById(
        len(buckets), "bucket"
    )


def _iter_suffixes(
    excerpts: pa.RecordBatch,
    width: int,
    min_prefix: int = 0,
    max_prefix: int = 2**64 - 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of suffixes whose 8-byte prefixes are in range, along with those prefixes."""
    data, offsets = arrays.flatten_bytes(excerpts["excerpt"])
    if len(data) < width:
        return
    rows = arrays.lengths_to_segment_ids(arrays.list_lengths(excerpts["suffixes"]))
    starts = offsets[rows] + excerpts["suffixes"].flatten().to_numpy()
    u64_view = np.ndarray(len(data) - 7, np.uint64, data, strides=1)
    prefixes = (
        u64_view[starts.clip(max=len(u64_view) - 1)].view(">u8").astype(np.uint64)
    )
    selected = np.flatnonzero((prefixes >= min_prefix) & (prefixes <= max_prefix))
    # Rows with the same id also share start offsets, which may be out of bounds for a shorter text.
    selected = selected[starts[selected] + width <= offsets[rows[selected] + 1]]

    heads = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=1)
    doc_ids = excerpts["doc_id"].to_numpy()
    base_positions = excerpts["place"].to_numpy() - offsets[:-1]
    chunk_size = 4 * BATCH_BYTES // width
    for chunk_start in range(0, len(selected), chunk_size):
        chunk = selected[chunk_start : chunk_start + chunk_size]
        row, start = rows[chunk], starts[chunk]
        suffixes = np.empty(len(chunk), make_suffix_dtype(width))
        suffixes["head"], suffixes["doc_id"] = heads[start], doc_ids[row]
        suffixes["place"] = base_positions[row] + start
        yield suffixes, prefixes[chunk]
