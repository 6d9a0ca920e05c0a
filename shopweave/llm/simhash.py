"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.text import ascii_lower
from shopweave.llm import arrays
from shopweave.llm.batches import map_batches, union_all
from shopweave.operators.components import connected_components
from shopweave.operators.joins import lookup_join, anti_join
from shopweave.operators.ranking import keep_latest
from shopweave.workspace import Materializer, materialize, scratch

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_fingerprints(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each ``doc_id``.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the word shingles, including duplicates. Text shorter than a shingle
    counts as one shingle, and null or blank text has fingerprint zero. Shingles from rows with the
    same id are combined, and rows with a null id are dropped.
    """
    words = F.regexp_extract_all(ascii_lower(text_column), F.lit(_WORD_PATTERN), 0)
    tokenized = (
        documents.select(id_column, words)
        .toDF("doc_id", "words")
        .dropna(subset="doc_id")
    )
    starts = f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS at"
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(shingle_words))
    hashes = tokenized.selectExpr("*", starts).selectExpr(
        "doc_id", f"if(size(words) > 0, xxhash64(concat_ws(' ', {shingle})), 0) AS hash"
    )
    # Each sum counts two bit positions, one in each 32-bit half of a long.
    packed_counts = [
        F.expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}) AS tally_{bit}")
        for bit in range(32)
    ]
    votes = hashes.groupBy("doc_id").agg(F.count("*").alias("shingles"), *packed_counts)
    bit_counts = [
        f"(shiftright(tally_{bit % 32}, {bit & 32}) & {2**32 - 1})" for bit in range(64)
    ]
    bits = [
        f"if(2 * {n} > shingles, shiftleft(1L, {bit}), 0L)"
        for bit, n in enumerate(bit_counts)
    ]
    return votes.selectExpr("doc_id", f"{' | '.join(bits)} AS fingerprint")


def cluster_by_simhash(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints (see :func:`compute_fingerprints`) are within
    Hamming distance ``max_distance``. Each connected component is labeled with its smallest id.
    ``bucket_size`` limits how many fingerprints are compared pairwise; the result is exact for any
    value. Null and blank texts are linked like any others. Other columns and rows with a null id
    are dropped.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, id_column, text_column, shingle_words)
    )
    return lookup_join(
        fingerprints,
        _find_components(fingerprints, max_distance, bucket_size),
        ["fingerprint"],
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Keep one unmodified row per :func:`cluster_by_simhash` cluster and all rows with a null id.

    The row with the smallest id is kept, with ties broken by the greatest text value. Duplicates
    are only combined through partial aggregation, so large clusters do not create hot keys.
    """
    fingerprints = compute_fingerprints(
        documents, id_column, text_column, shingle_words
    )
    canonical_ids = _find_components(
        fingerprints, max_distance, bucket_size
    ).selectExpr("component_id AS doc_id")
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.struct("*").alias("row")
    )
    unique_by_id = keep_latest(
        rows.dropna(subset="doc_id"), ["doc_id"], [f"row.{text_column}"]
    )
    deduped = unique_by_id.join(canonical_ids.distinct(), "doc_id", "left_semi")
    return deduped.union(rows.filter("doc_id IS NULL")).select("row.*")


def _find_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return the ``component_id`` of each distinct ``fingerprint``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    with scratch(fingerprints.sparkSession) as store:
        components = connected_components(
            _build_edges(nodes, max_distance, bucket_size, store)
        )
    return lookup_join(nodes, components, ["node"]).selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )


def _build_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int, store: Materializer
) -> DataFrame:
    """Build an edge list with the same connected components as the full near-duplicate graph.

    By the pigeonhole principle, near-duplicate fingerprints match on at least one of
    ``max_distance + 1`` bit blocks, so they share a bucket. Oversized buckets are split the same
    way on the bits where their members still differ, so blocking keys get longer for larger
    corpora and dense clusters.
    """
    bucket_keys = ["mask", "shared"]
    members = nodes.select(
        "*",
        F.lit(0).cast("long").alias("mask"),
        _build_block_masks("-1L", max_distance + 1),
    )
    final_buckets = []
    while True:
        masks = members.selectExpr(
            "fingerprint", "node", "mask", "explode(blocks) AS block"
        )
        keyed = masks.selectExpr(
            "fingerprint", "node", "mask | block AS mask"
        ).distinct()
        keyed = store(keyed.withColumn("shared", F.expr("fingerprint & mask")))
        bucket_stats = keyed.groupBy(*bucket_keys).agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS free"),
        )
        oversized = bucket_stats.filter(
            f"size > {bucket_size} AND bit_count(free) > {max_distance}"
        )
        oversized = store(
            oversized.select(*bucket_keys, _build_block_masks("free", max_distance + 1))
        )
        member_list = F.collect_list(F.struct("fingerprint", "node")).alias("members")
        final_buckets.append(
            anti_join(keyed, oversized, bucket_keys)
            .groupBy(*bucket_keys)
            .agg(member_list)
        )
        if oversized.isEmpty():
            break
        members = lookup_join(keyed, oversized, bucket_keys, "inner")

    buckets = union_all(final_buckets).filter("size(members) > 1").select("members")
    schema = nodes.selectExpr("node AS a", "node AS b").schema
    return map_batches(buckets, partial(_find_spanning_edges, max_distance), schema)


def _build_block_masks(bits_expr: str, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits_expr`` round-robin across ``num_blocks`` bitmasks."""
    set_bits = f"filter(sequence(0, 63), bit -> getbit({bits_expr}, bit) = 1)"
    block_bits = f"filter({set_bits}, (bit, nth) -> nth % {num_blocks} = block)"
    mask = f"aggregate({block_bits}, 0L, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask})").alias(
        "blocks"
    )


def _find_spanning_edges(max_distance: int, buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Verify Hamming distances within each bucket and emit at most one edge per member."""
    sizes = arrays.list_lengths(buckets["members"])
    fingerprints, nodes = buckets["members"].flatten().flatten()
    fingerprints = fingerprints.to_numpy().view(np.uint64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    root = idx = np.arange(len(fingerprints))
    for step in range(1, sizes.max()):
        idx = idx[idx + step < ends[idx]]
        matches = idx[
            np.bitwise_count(fingerprints[idx] ^ fingerprints[idx + step])
            <= max_distance
        ]
        if (root[matches] != root[matches + step]).any():
            root = arrays.label_components(
                len(root), root[matches], root[matches + step]
            )[root]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {"a": nodes.take(non_roots), "b": nodes.take(root[non_roots])}
    )
