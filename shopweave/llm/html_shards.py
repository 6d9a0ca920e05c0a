"""Detect repeated HTML blocks for hosts that are too large for a single task.

The 64-bit digests of all substrings in each shard of a host are shuffled into buckets to find
those that also occur in another shard. This must happen before a shard can determine which of its
pages contain a unique run. Each shard then counts those pages per substring, and the partial
counts are summed in each bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopweave.llm import arrays
from shopweave.llm.batches import map_cogroups, map_groups, union_all
from shopweave.llm.html_blocks import Block, parse_blocks
from shopweave.llm.html_repeats import RepetitionConfig, SharedSubstrings
from shopweave.workspace import Materializer, materialize, scratch

SHARD_KEYS = ["host", "shard"]
FLAGS_SCHEMA = "host string, shard long, flags binary"

_BUCKET_KEYS = ["host", "bucket"]
_SHARDS_PER_BUCKET = 16
# The digests are shuffled in this many steps, each of which releases its shuffle files.
_NUM_STEPS = 2
# A payload is a row of packed arrays shuffled between a shard and a bucket.
_PAYLOAD_KEY_SCHEMA = "host string, shard long, bucket long"
_SHARED_SUBSTRINGS_SCHEMA = f"{_PAYLOAD_KEY_SCHEMA}, numbers binary, slots binary"


def read_pages(shard: pa.Table) -> tuple[pa.Table, list[list[Block]]]:
    """Return the rows, sorted by HTML for a deterministic order, and each page's parsed blocks."""
    shard = shard.sort_by("html")
    return shard, [parse_blocks(html.as_py()) for html in shard["html"]]


def flag_blocks(
    pages_df: DataFrame, rule: RepetitionConfig, num_partitions: int
) -> DataFrame:
    """Compute each shard's block ``flags``, equivalent to using a single suffix array per host.

    ``pages_df`` must contain the ``html`` of every page of each host, already assigned to shards.
    The ``shards`` column holds the host's shard count.
    """
    with scratch(pages_df.sparkSession) as materialize_temp:
        shards_df, shared_df = _compare_shards(
            pages_df, rule, num_partitions, materialize_temp
        )
        count_pages = partial(_count_pages, rule)
        counts_df = map_cogroups(
            shards_df,
            shared_df,
            SHARD_KEYS,
            count_pages,
            f"{_SHARED_SUBSTRINGS_SCHEMA}, pages binary",
        )
        totals_df = map_groups(
            counts_df,
            _BUCKET_KEYS,
            _sum_page_counts,
            f"{_PAYLOAD_KEY_SCHEMA}, numbers binary, pages binary",
        )
        return materialize(
            map_cogroups(
                shards_df,
                totals_df,
                SHARD_KEYS,
                partial(_flag_shard, rule),
                FLAGS_SCHEMA,
            )
        )


def read_flags(flags_table: pa.Table) -> np.ndarray:
    """Decode the two flags per block from a shard's row in the :func:`flag_blocks` output."""
    return _unpack(flags_table["flags"], bool)[0].reshape(2, -1)


def _compare_shards(
    pages_df: DataFrame,
    rule: RepetitionConfig,
    num_partitions: int,
    materialize_output: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return each shard's ``substrings`` and those shared across shards, discarding the digests."""
    with scratch(pages_df.sparkSession) as materialize_temp:
        partitioned_df = pages_df.select(*SHARD_KEYS, "shards", "html").repartition(
            num_partitions, *SHARD_KEYS
        )
        schema = f"{_PAYLOAD_KEY_SCHEMA}, first long, digests binary, substrings binary"
        indexed_df = materialize_temp(
            map_groups(partitioned_df, SHARD_KEYS, partial(_index_shard, rule), schema)
        )
        payloads_df = indexed_df.drop("substrings")
        step_expr = f"pmod(bucket + hash(host), {_NUM_STEPS})"
        shared_df = union_all(
            materialize_output(
                map_groups(
                    payloads_df.filter(f"{step_expr} = {step}"),
                    _BUCKET_KEYS,
                    _find_shared_substrings,
                    _SHARED_SUBSTRINGS_SCHEMA,
                )
            )
            for step in range(_NUM_STEPS)
        )
        return (
            materialize_output(
                indexed_df.filter("bucket IS NULL").select(*SHARD_KEYS, "substrings")
            ),
            shared_df,
        )


def _index_shard(rule: RepetitionConfig, shard: pa.Table) -> pa.Table:
    """Build one ``digests`` payload per bucket and one row with the serialized ``substrings``.

    Substring IDs within a payload are consecutive, starting at ``first``.
    """
    substrings, digests = SharedSubstrings.digested(read_pages(shard)[1], rule)
    num_buckets = -(-shard["shards"][0].as_py() // _SHARDS_PER_BUCKET)
    bucket_ids = ((digests >> 32) * num_buckets >> 32).astype(np.int64)
    bucket_starts, bucket_sizes = arrays.runs(bucket_ids)
    packed_digests = _pack(digests, arrays.lengths_to_offsets(bucket_sizes))
    payloads = pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "first": bucket_starts,
            "digests": packed_digests,
        }
    )
    substrings_row = pa.table({"substrings": [substrings.packed().tobytes()]})
    rows = pa.concat_tables(
        [payloads, substrings_row], promote_options="default"
    ).combine_chunks()
    for column_index, key in enumerate(SHARD_KEYS):
        rows = rows.add_column(column_index, key, pa.repeat(shard[key][0], len(rows)))
    return rows


def _find_shared_substrings(payloads: pa.Table) -> pa.Table:
    """Find substrings that occur in multiple shards.

    Return their shard-local IDs (``numbers``) and their indices within the bucket (``slots``).
    """
    digests, offsets = _unpack(payloads["digests"], np.uint64)
    sorted_digests = np.sort(digests)
    duplicate_digests = pa.array(
        sorted_digests[1:][sorted_digests[1:] == sorted_digests[:-1]]
    ).unique()
    matches = pc.index_in(pa.array(digests), value_set=duplicate_digests)
    shared_indices = np.flatnonzero(matches.is_valid().to_numpy(zero_copy_only=False))
    payload_indices = np.searchsorted(offsets, shared_indices, "right") - 1
    substring_ids = (
        shared_indices
        - offsets[payload_indices]
        + payloads["first"].to_numpy()[payload_indices]
    ).astype(np.int32)
    slots = matches.drop_null().to_numpy()
    return _build_shard_payloads(
        payloads,
        np.searchsorted(shared_indices, offsets),
        numbers=substring_ids,
        slots=slots,
    )


def _count_pages(rule: RepetitionConfig, shard: pa.Table, shared: pa.Table) -> pa.Table:
    substring_ids, offsets = _unpack(shared["numbers"], np.int32)
    counts = _load_substrings(rule, shard).page_counts(substring_ids)
    return shared.append_column(
        "pages", _pack(counts[substring_ids].astype(np.int32), offsets)
    )


def _sum_page_counts(payloads: pa.Table) -> pa.Table:
    substring_ids, offsets = _unpack(payloads["numbers"], np.int32)
    slots, counts = (
        _unpack(payloads[name], np.int32)[0] for name in ("slots", "pages")
    )
    totals = np.bincount(slots, counts).astype(np.int64)
    return _build_shard_payloads(
        payloads, offsets, numbers=substring_ids, pages=totals[slots]
    )


def _flag_shard(rule: RepetitionConfig, shard: pa.Table, totals: pa.Table) -> pa.Table:
    substrings = _load_substrings(rule, shard)
    substring_ids = _unpack(totals["numbers"], np.int32)[0]
    counts = substrings.page_counts(substring_ids)
    counts[substring_ids] = _unpack(totals["pages"], np.int64)[0]
    flags = pa.array([substrings.repeated_blocks(counts).tobytes()], pa.binary())
    return shard.select(SHARD_KEYS).append_column("flags", flags)


def _load_substrings(rule: RepetitionConfig, shard: pa.Table) -> SharedSubstrings:
    return SharedSubstrings.unpacked(_unpack(shard["substrings"], np.int32)[0], rule)


def _build_shard_payloads(
    payloads: pa.Table, offsets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    key_columns = {key: payloads[key] for key in (*SHARD_KEYS, "bucket")}
    return pa.table(
        key_columns | {name: _pack(values, offsets) for name, values in columns.items()}
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.from_bytes(
        values.view(np.uint8), offsets * values.itemsize, pa.binary()
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
