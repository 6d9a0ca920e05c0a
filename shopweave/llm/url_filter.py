"""URL allowlists and blocklists, stored as sorted arrays of 64-bit digests.

The lists are compiled into Arrow files that each executor memory-maps. Workers share the mapped
memory and load only the parts visited by a binary search, so a list can exceed available memory
and the input rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave import storage
from shopweave.functions.text import ascii_lower
from shopweave.llm import arrays
from shopweave.llm.batches import make_arrow_udf, map_partitions
from shopweave.llm.urls import url_host, url_path
from shopweave.workspace import Workspace

# Must match the seed of Spark's xxhash64, which hashes the keys when the index is built.
_HASH_SEED = 42

# A rule key maps to its verdict, and a host key maps to the byte lengths of its rules' paths.
INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "digest": pa.int64(),
        "key": pa.string(),
        "verdict": pa.string(),
        "path_lengths": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class UrlIndex:
    """Hash-partitioned index of URL rules, with one file per shard (None for an empty shard)."""

    files: tuple[str | None, ...]
    longest_host: int

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Look up slices of ``data`` as keys and return matches, with the slice index as ``probe``."""
        buffer = data.tobytes()
        keys = [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        digests = np.array(
            [xxhash.xxh64_intdigest(key, _HASH_SEED) for key in keys], np.uint64
        )
        digests, keys = digests.view(np.int64), pa.array(keys, pa.binary()).view(
            pa.string()
        )
        shards = digests % len(self.files)
        matches = []
        for shard in np.unique(shards):
            if name := self.files[shard]:
                shard_probes = np.flatnonzero(shards == shard)
                entries = _mmap_index_shard(name)
                for probe_idx, entry_idx in search(
                    entries, digests[shard_probes], keys.take(shard_probes)
                ):
                    matches.append(
                        entries.take(entry_idx).append_column(
                            "probe", shard_probes[probe_idx]
                        )
                    )
        return pa.Table.from_batches(
            matches, INDEX_ENTRY_SCHEMA.append(pa.field("probe", pa.int64()))
        )


def search(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching (key indices, entry indices), comparing keys to resolve hash collisions."""
    entry_digests = entries["digest"].to_numpy()
    probe_idx = np.arange(len(digests))
    entry_idx = np.searchsorted(entry_digests, digests)
    while len(probe_idx):
        same_digest = (entry_idx < len(entry_digests)) & (
            entry_digests.take(entry_idx, mode="clip") == digests[probe_idx]
        )
        probe_idx = probe_idx[same_digest]
        entry_idx = entry_idx[same_digest]
        same_key = pc.equal(entries["key"].take(entry_idx), keys.take(probe_idx))
        same_key = same_key.to_numpy(zero_copy_only=False)
        yield probe_idx[same_key], entry_idx[same_key]
        probe_idx = probe_idx[~same_key]
        entry_idx = entry_idx[~same_key] + 1


def compile_rules(
    rules: DataFrame, file_bytes: int = 16 << 20, max_bytes: int = 32 << 30
) -> UrlIndex:
    """Compile rules (``host``, ``path``, ``verdict``) and distribute the index to the executors.

    A verdict is ``allow`` or ``block``; if a rule has both, ``block`` takes precedence. A null path
    is treated as empty and matches every path. Rules that cannot match any URL are dropped.

    Raises ``ValueError`` for any other verdict, or if the index's estimated size on each executor's
    disk exceeds ``max_bytes``.
    """
    spark = rules.sparkSession
    rules = rules.select(ascii_lower("host"), F.coalesce("path", F.lit("")), "verdict")
    rules = rules.toDF("host", "path", "verdict").filter(
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    estimated_bytes, longest_host, invalid_count = rules.selectExpr(
        "zeroifnull(sum(2 * octet_length(host) + octet_length(path) + 64))",
        "zeroifnull(max(octet_length(host)))",
        "count_if(verdict IS NULL OR verdict NOT IN ('allow', 'block'))",
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} rules neither allow nor block")
    if estimated_bytes > max_bytes:
        raise ValueError(
            f"the rules need up to {estimated_bytes} bytes, more than max_bytes"
        )

    entries = rules.selectExpr(
        """stack(2, concat(host, path), verdict, NULL, host, NULL, octet_length(path))
        AS (key, verdict, path_length)"""
    )
    entries = entries.groupBy(F.xxhash64("key").alias("digest"), "key").agg(
        F.max("verdict").alias("verdict"),
        F.collect_set("path_length").alias("path_lengths"),
    )
    files = [None] * (estimated_bytes // file_bytes + 1)
    partitioned = entries.repartitionById(
        len(files), F.pmod("digest", F.lit(len(files))).cast("int")
    )
    shards = map_partitions(
        partitioned,
        partial(_build_index_shard, len(files)),
        "shard long, content binary",
    )
    # The text writer supports any file system and preserves raw bytes. Its trailing newline falls
    # after the end of the Arrow stream and is never read.
    index_dir = Workspace(spark, "url_index").folder
    contents = shards.selectExpr("shard", "string(content)")
    contents.write.partitionBy("shard").text(index_dir, compression="none")
    file_system, index_path = storage.resolve_hadoop_path(spark, index_dir)
    for child in (status.getPath() for status in file_system.listStatus(index_path)):
        if shard := child.getName().partition("shard=")[2]:
            (file,) = file_system.listStatus(child)
            files[int(shard)] = _distribute_file(spark, file.getPath())
    return UrlIndex(tuple(files), longest_host)


def apply_url_rules(
    pages: DataFrame, index: UrlIndex, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. If no rule matches, as for a
    null URL or one without ``://``, the rule is null and the verdict is ``default``. All rows are
    preserved, and existing columns with these names are overwritten.
    """
    host = url_host(url_column)
    path = url_path(url_column)
    match_rules = partial(_match_rules, index)
    best_match = make_arrow_udf(
        pages.sparkSession, match_rules, "key string, verdict string"
    )(host, path)
    verdict = F.coalesce(best_match["verdict"], F.lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": best_match["key"], "verdict": verdict}
    )


def _build_index_shard(shards: int, entries: pa.Table) -> pa.Table:
    entries = entries.cast(INDEX_ENTRY_SCHEMA).sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, INDEX_ENTRY_SCHEMA) as writer:
        writer.write_table(entries)
    content = sink.getvalue().to_pybytes()
    return pa.table(
        {"shard": [entries["digest"][0].as_py() % shards], "content": [content]}
    )


def _distribute_file(spark: SparkSession, path: Any) -> str:
    """Return the path of a locally mounted file, or add it to ``SparkFiles`` and return its name."""
    if path.toUri().getScheme() == "file":
        return path.toUri().getPath()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


@lru_cache(maxsize=4096)
def _mmap_index_shard(name: str) -> pa.RecordBatch:
    with pa.memory_map(name if name.startswith("/") else SparkFiles.get(name)) as file:
        return pa.ipc.open_stream(file).read_next_batch()


def _match_rules(index: UrlIndex, hosts: pa.Array, paths: pa.Array) -> pa.Array:
    """Find each URL's best rule by looking up its host and parent domains, then path prefixes."""
    data, offsets = arrays.flatten_bytes(pc.binary_join_element_wise(hosts, paths, ""))
    host_ends = offsets[:-1] + pc.binary_length(hosts).to_numpy()
    dots = np.flatnonzero(data == ord("."))
    url_idx = np.concatenate(
        [np.arange(len(hosts)), np.searchsorted(offsets, dots, "right") - 1]
    )
    starts = np.concatenate([offsets[:-1], dots + 1])
    is_domain = (starts < host_ends[url_idx]) & (
        host_ends[url_idx] - starts <= index.longest_host
    )
    url_idx, starts = url_idx[is_domain], starts[is_domain]

    domains = index.find(data, starts, host_ends[url_idx])
    path_lengths = domains["path_lengths"].combine_chunks()
    domain_idx = np.repeat(
        domains["probe"].to_numpy(), arrays.list_lengths(path_lengths)
    )
    url_idx, starts = url_idx[domain_idx], starts[domain_idx]
    ends = host_ends[url_idx] + path_lengths.flatten().to_numpy()
    url_idx, starts, ends = (
        values[ends <= offsets[url_idx + 1]] for values in (url_idx, starts, ends)
    )

    matches = index.find(data, starts, ends)
    matches = matches.filter(pc.is_valid(matches["verdict"]))
    probe_idx = matches["probe"].to_numpy()
    order = np.lexsort(
        (
            starts[probe_idx],
            -pc.utf8_length(matches["key"]).to_numpy(),
            url_idx[probe_idx],
        )
    )
    best_idx = order[arrays.runs(url_idx[probe_idx[order]])[0]]
    best_idx_by_url = np.full(len(hosts), -1)
    best_idx_by_url[url_idx[probe_idx[best_idx]]] = best_idx
    best_matches = matches.select(["key", "verdict"]).take(
        pa.array(best_idx_by_url, mask=best_idx_by_url < 0)
    )
    return best_matches.to_struct_array().combine_chunks()
