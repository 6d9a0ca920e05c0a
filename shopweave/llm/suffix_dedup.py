"""Exact substring deduplication across documents with a distributed suffix array.

1. :mod:`suffix_screen` prunes the suffixes that cannot affect the result, which is most of them.
2. The rest are range-partitioned by their leading bytes using sampled bounds. Ties are ordered by
   document, so a very common passage is spread across many buckets.
3. Each bucket is sorted with multikey quicksort. In a run of equal suffixes, all those outside
   the earliest document are repeats.
4. A bucket's first and last runs may continue in adjacent buckets, so these boundary runs are
   compared across buckets.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm import arrays, parcels, suffix_ranges, suffix_screen
from shopweave.llm.batches import make_arrow_udf, map_batches, map_partitions, union_all
from shopweave.llm.suffix_sort import multikey_quicksort
from shopweave.operators.projection import select_once
from shopweave.workspace import materialize, scratch

# A repeated window. The checksum of the document text distinguishes rows that share an id.
_REPEAT_DTYPE = np.dtype([("doc_id", "i8"), ("checksum", "i4"), ("start", "i4")])
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_EXCERPTS_TYPE = "array<struct<start: int, end: int, suffixes: array<int>>>"
_BUCKET_RESULT_SCHEMA = f"{parcels.SCHEMA}, head binary, earliest long"
_TEXT_BYTES_PER_BUCKET = 8 << 20


def mark_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
    passes: int = 4,
    suffixes_per_bucket: int = 100_000,
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with the repeated ``spans`` of its text.

    A byte of the UTF-8 text is repeated if it is part of a ``min_bytes`` substring that also
    occurs in a document with a smaller id. Spans are maximal, half-open byte ranges in ascending
    order. Suffixes are sorted in multiple ``passes`` to reduce peak shuffle disk usage.

    Ids must be integers. Null text is treated as empty, and long texts are never truncated. Rows
    with the same id are not matched against each other, and rows with a null id are excluded from
    matching. Every row is returned.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 16 and 4096")
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"))
    doc_id = F.col("row")[id_column].cast("long")
    content = F.col("row")[text_column].cast("binary")
    texts = rows.select(doc_id.alias("doc_id"), content.alias("content")).dropna()
    total_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    buckets = (
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
        + spark.sparkContext.defaultParallelism
    )

    with scratch(spark) as store:
        excerpts = store(
            _extract_excerpts(
                texts, store(_find_candidate_excerpts(texts, min_bytes, buckets))
            )
        )
        bounds = suffix_ranges.compute_range_bounds(
            excerpts, min_bytes, suffixes_per_bucket, store
        )
        range_ids = range(len(bounds) + 1)
        ranges_per_pass = math.ceil(len(range_ids) / passes)
        sort_bucket = partial(_sort_bucket, width=min_bytes, buckets=buckets)
        results = []
        for first in range_ids[::ranges_per_pass]:
            partitioned = suffix_ranges.range_partition_suffixes(
                excerpts, min_bytes, bounds, range_ids[first:][:ranges_per_pass]
            )
            results.append(
                store(map_partitions(partitioned, sort_bucket, _BUCKET_RESULT_SCHEMA))
            )
        spans = materialize(
            _build_repeat_spans(
                _resolve_boundary_repeats(union_all(results)), min_bytes, buckets
            )
        )

    keyed = rows.withColumns({"doc_id": doc_id, "checksum": F.hash(content)})
    marked = keyed.join(spans, ["doc_id", "checksum"], "left")
    return marked.select(
        "row", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def remove_spans(
    spark: SparkSession, text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` with ``spans`` removed. Null text is treated as empty.

    With ``whole_characters``, a character that partially overlaps a span is removed entirely.
    """
    remove_udf = make_arrow_udf(
        spark, partial(_remove_spans_batch, whole_characters), "binary"
    )
    return remove_udf(text.cast("binary"), spans)


def drop_repeated_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
) -> DataFrame:
    """Remove the characters flagged by :func:`mark_repeats`, leaving other columns unchanged.

    Rows whose entire text is removed are dropped. Rows whose text was null or empty are kept as is.
    """
    marked = mark_repeats(documents, id_column, text_column, min_bytes)
    text = F.col("row")[text_column]
    deduped_text = remove_spans(
        documents.sparkSession, text, F.col("spans"), whole_characters=True
    )
    deduped = select_once(
        marked, ["row", "spans"], {"kept": deduped_text.cast("string")}
    )
    row = F.col("row").withField(text_column, F.when(text.isNotNull(), F.col("kept")))
    return (
        deduped.filter("kept != '' OR size(spans) = 0")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_candidate_excerpts(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Find the ``excerpts`` of each document that contain candidate suffixes to sort."""

    def pack_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_bytes(batch["content"])
        segments = suffix_screen.extract_segments(
            data, offsets, batch["doc_id"].to_numpy(), width
        )
        return parcels.pack(*suffix_screen.route_segments(segments), buckets)

    def pack_candidates(segments: np.ndarray) -> pa.RecordBatch:
        return _pack_by_document(suffix_screen.select_candidates(segments), buckets)

    def build_excerpts(candidates: np.ndarray) -> pa.RecordBatch:
        doc_ids, starts = suffix_screen.expand_candidate_suffixes(candidates)
        first_idx, sizes, spans = _merge_windows(starts, width, doc_ids, starts >> 16)
        relative_starts = (starts - np.repeat(starts[first_idx], sizes)).astype(
            np.int32
        )
        excerpts = spans.append_column(
            "suffixes",
            arrays.to_list_array(arrays.lengths_to_offsets(sizes), relative_starts),
        )
        return _collect_lists_by_key(excerpts, "excerpts", doc_id=doc_ids[first_idx])

    segments_df = map_batches(texts, pack_segments, parcels.SCHEMA)
    candidates_df = parcels.map_buckets(
        segments_df,
        buckets,
        suffix_screen.SEGMENT_DTYPE,
        pack_candidates,
        parcels.SCHEMA,
    )
    schema = f"doc_id long, excerpts {_EXCERPTS_TYPE}"
    return parcels.map_buckets(
        candidates_df, buckets, suffix_screen.CANDIDATE_DTYPE, build_excerpts, schema
    )


def _extract_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    joined = texts.withColumn("checksum", F.hash("content")).join(
        candidates.hint("merge"), "doc_id"
    )
    return joined.selectExpr(
        "doc_id", "checksum", "content", "inline(excerpts)"
    ).selectExpr(
        "doc_id",
        "shiftleft(bigint(checksum), 32) + start AS place",
        "substring(content, start + 1, end - start) AS excerpt",
        "suffixes",
    )


def _sort_bucket(bucket: pa.Table, width: int, buckets: int) -> pa.Table:
    """Sort a bucket and pack its repeats and the earliest suffixes of its two boundary runs."""
    records = parcels.unpack_plain(bucket, suffix_ranges.make_suffix_dtype(width))
    heads = records.view(np.uint8).reshape(len(records), -1)[:, :width]
    order, run_starts = multikey_quicksort(heads)
    sizes = np.diff(run_starts, append=len(order))
    positions = records["place"][order]
    suffixes = np.empty(len(order), _REPEAT_DTYPE)
    suffixes["doc_id"] = records["doc_id"][order]
    suffixes["checksum"], suffixes["start"] = positions >> 32, positions & 0xFFFFFFFF
    min_doc_ids = np.minimum.reduceat(suffixes["doc_id"], run_starts)

    repeats = suffixes.compress(suffixes["doc_id"] > np.repeat(min_doc_ids, sizes))
    batches = [_add_boundary_columns(_pack_by_document(repeats, buckets), None, None)]
    for run in {0, len(run_starts) - 1}:
        members = suffixes[run_starts[run] : run_starts[run] + sizes[run]]
        unresolved = _pack_by_document(
            members[members["doc_id"] == min_doc_ids[run]], buckets
        )
        batches.append(
            _add_boundary_columns(
                unresolved, heads[order[run_starts[run]]].tobytes(), min_doc_ids[run]
            )
        )
    return pa.Table.from_batches(batches)


def _add_boundary_columns(
    batch: pa.RecordBatch, head: bytes | None, min_doc_id: int | None
) -> pa.RecordBatch:
    batch = batch.append_column(
        "head", pa.repeat(pa.scalar(head, pa.binary()), len(batch))
    )
    return batch.append_column(
        "earliest", pa.repeat(pa.scalar(min_doc_id, pa.int64()), len(batch))
    )


def _resolve_boundary_repeats(results: DataFrame) -> DataFrame:
    """Return all repeats, adding boundary runs that match an earlier document in another bucket."""
    has_earlier_match = F.expr("earliest > min(earliest) OVER (PARTITION BY head)")
    boundary_repeats = (
        results.filter("head IS NOT NULL")
        .withColumn("beaten", has_earlier_match)
        .filter("beaten")
    )
    local_repeats = results.filter("head IS NULL")
    return union_all(
        df.select("bucket", "parcel") for df in (local_repeats, boundary_repeats)
    )


def _build_repeat_spans(repeats: DataFrame, width: int, buckets: int) -> DataFrame:
    """Merge each text's repeated windows into maximal spans."""

    def merge_repeats(records: np.ndarray) -> pa.RecordBatch:
        records = records.take(
            arrays.argsort_by_columns(*(records[name] for name in _REPEAT_DTYPE.names))
        )
        doc_ids = records["doc_id"]
        checksums = records["checksum"]
        first_idx, _, spans = _merge_windows(
            records["start"], width, doc_ids, checksums
        )
        return _collect_lists_by_key(
            spans, "spans", doc_id=doc_ids[first_idx], checksum=checksums[first_idx]
        )

    schema = f"doc_id long, checksum int, spans {_SPANS_TYPE}"
    return parcels.map_buckets(repeats, buckets, _REPEAT_DTYPE, merge_repeats, schema)


def _merge_windows(
    starts: np.ndarray, width: int, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Merge sorted windows with equal keys that overlap or are adjacent.

    Returns each span's first window index, window count and bounds.
    """
    first_idx, sizes = arrays.runs(np.cumsum(np.diff(starts, prepend=0) > width), *keys)
    bounds = {"start": starts[first_idx], "end": starts[first_idx + sizes - 1] + width}
    return (
        first_idx,
        sizes,
        pa.record_batch({k: v.astype(np.int32) for k, v in bounds.items()}),
    )


def _collect_lists_by_key(
    items: pa.RecordBatch, list_column: str, **keys: np.ndarray
) -> pa.RecordBatch:
    """Return one row per run of equal keys, with its items collected into a list."""
    run_starts, sizes = arrays.runs(*keys.values())
    grouped = arrays.to_list_array(
        arrays.lengths_to_offsets(sizes), items.to_struct_array()
    )
    return pa.record_batch(
        {key: values[run_starts] for key, values in keys.items()}
        | {list_column: grouped}
    )


def _pack_by_document(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    return parcels.pack(records, arrays.hash_integers(records["doc_id"]), buckets)


def _remove_spans_batch(
    whole_characters: bool, contents: pa.Array, spans: pa.Array
) -> pa.Array:
    data, offsets = arrays.flatten_bytes(contents)
    base_offsets = np.repeat(offsets[:-1], arrays.list_lengths(spans))
    starts, ends = (
        base_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        starts[1:] = np.maximum(starts[1:], ends[:-1])
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        arrays.lengths_to_offsets(arrays.list_lengths(spans))
    ]
    return arrays.from_bytes(retained_bytes, offsets - cumulative_removed, pa.binary())
