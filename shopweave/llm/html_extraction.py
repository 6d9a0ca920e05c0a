"""Extract the main text of web pages using a suffix array per host.

A host's pages are concatenated into one stream of markup and word tokens. Its suffix array finds
substrings shared by multiple pages, and the blocks they cover are treated as the site template.
The remaining blocks are page-specific and are kept unless the markup identifies them as
non-article content, such as comments and ads, which also vary between pages.

A host too large for one task is split into shards, each with its own suffix array. All substrings
are compared across shards, so the output does not depend on shard assignment.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm import arrays
from shopweave.llm.batches import map_cogroups, union_all
from shopweave.llm.html_blocks import ARTICLE, MAIN, Block
from shopweave.llm.html_repeats import RepetitionConfig, SharedSubstrings
from shopweave.llm.html_shards import (
    FLAGS_SCHEMA,
    SHARD_KEYS,
    flag_blocks,
    read_flags,
    read_pages,
)
from shopweave.llm.urls import url_host
from shopweave.operators.joins import lookup_join
from shopweave.workspace import materialize, scratch

_HTML_BYTES_PER_TASK = 8 << 20
# A host's digests use more disk than its pages, so large hosts are processed in separate passes.
_NUM_PASSES = 3


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    repetition: RepetitionConfig = RepetitionConfig(),
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, ``text`` and ``boilerplate_chars``.

    ``text`` is the page's retained blocks in order, joined by newlines. ``boilerplate_chars`` is
    the number of characters removed by suffix array matching. Each host is hash-partitioned into
    shards of about ``shard_bytes`` of HTML. Repeated text and near-duplicate pages (which do not
    count as repeats) are both detected host-wide, so the result is independent of ``shard_bytes``.

    Null HTML yields empty text, and malformed or very long markup is parsed in full. Pages without
    a host are filtered by markup only. Rows with null or duplicate ids are preserved. Other
    columns are dropped.
    """
    pages_df = pages.select(id_column, url_column, html_column).toDF(
        "page_id", "url", "html"
    )
    pages_df = pages_df.withColumn("host", url_host("url"))
    host_bytes = F.sum(F.zeroifnull(F.octet_length("html")) + 256)
    spark = pages.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    with scratch(spark) as materialize_temp:
        hosts_df = materialize_temp(
            pages_df.groupBy("host").agg(host_bytes.alias("size"))
        )
        total_bytes = hosts_df.agg(F.sum("size")).first()[0] or 0
        hosts_df = hosts_df.withColumn("shards", F.ceil(F.col("size") / shard_bytes))
        large_hosts_df = materialize(
            hosts_df.filter("shards > 1").withColumn(
                "turn", _assign_pass(total_bytes, num_cores)
            )
        )
    sharded_df = lookup_join(
        pages_df, large_hosts_df.drop("size"), ["host"]
    ).withColumn(
        "shard", F.expr("pmod(xxhash64(page_id, url, html), coalesce(shards, 1))")
    )
    flag_dfs = [
        flag_blocks(
            sharded_df.filter(F.col("turn") == pass_id),
            repetition,
            pass_bytes // _HTML_BYTES_PER_TASK + num_cores,
        )
        for pass_id, pass_bytes in large_hosts_df.dropna(subset="turn")
        .groupBy("turn")
        .sum("size")
        .collect()
    ]
    flags_df = (
        union_all(flag_dfs) if flag_dfs else spark.createDataFrame([], FLAGS_SCHEMA)
    )
    schema = pages_df.selectExpr(
        "page_id", "url", "html AS text", "0L AS boilerplate_chars"
    ).schema
    num_partitions = total_bytes // _HTML_BYTES_PER_TASK + num_cores
    sharded_df, flags_df = (
        df.repartition(num_partitions, *SHARD_KEYS)
        for df in (sharded_df.drop("turn"), flags_df)
    )
    return map_cogroups(
        sharded_df, flags_df, SHARD_KEYS, partial(_extract_shard, repetition), schema
    )


def _assign_pass(total_bytes: int, num_cores: int) -> Column:
    """Assign each host to a processing pass.

    Skewed hosts get their own pass. All hosts share one pass if splitting would leave cores idle.
    """
    pass_expr = f"if(size > {total_bytes // (_NUM_PASSES + 1)}, xxhash64(host), pmod(xxhash64(host), {_NUM_PASSES}))"
    return F.when(
        F.col("host") != "",
        F.expr(pass_expr if total_bytes > num_cores * _HTML_BYTES_PER_TASK else "0L"),
    )


def _extract_shard(
    rule: RepetitionConfig, shard: pa.Table, flags_table: pa.Table
) -> pa.Table:
    shard, pages = read_pages(shard)
    if len(flags_table):
        flags = read_flags(flags_table)
    else:
        substrings = SharedSubstrings.of(pages, rule)
        has_host = bool(shard["host"][0].as_py())
        flags = substrings.repeated_blocks(substrings.page_counts()) & has_host
    texts, removed_chars = _extract_page_texts(pages, flags)
    extracted = shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return extracted.append_column(
        "boilerplate_chars", pa.array(removed_chars, pa.int64())
    )


def _extract_page_texts(
    pages: list[list[Block]], flags: np.ndarray
) -> tuple[list[str], list[int]]:
    """Return each page's main text and the number of characters removed as repeated boilerplate."""
    texts, removed_chars = [], []
    for blocks, repeated, site_wide in _iter_pages_with_flags(pages, flags):
        boilerplate_flags = _flag_boilerplate(blocks, repeated, site_wide)
        retained_blocks = [
            block
            for block, is_boilerplate in zip(blocks, boilerplate_flags)
            if not is_boilerplate
        ]
        texts.append(
            "\n".join(block.text for block in _select_article_blocks(retained_blocks))
        )
        removed_chars.append(_count_chars(blocks) - _count_chars(retained_blocks))
    return texts, removed_chars


def _iter_pages_with_flags(
    pages: list[list[Block]], flags: np.ndarray
) -> Iterator[tuple[list[Block], list[bool], list[bool]]]:
    for blocks, offset in zip(
        pages, arrays.lengths_to_offsets([len(blocks) for blocks in pages])
    ):
        yield blocks, *flags[:, offset : offset + len(blocks)].tolist()


def _find_page_specific_body(
    blocks: list[Block], site_wide: list[bool]
) -> tuple[range | None, int | None]:
    """Apply :func:`_find_body` to a page's article blocks, excluding site-wide blocks."""
    return _find_body(
        _select_article_blocks(
            [
                block
                for block, is_site_wide in zip(blocks, site_wide)
                if not is_site_wide
            ]
        )
    )


def _flag_boilerplate(
    blocks: list[Block], repeated: list[bool], site_wide: list[bool]
) -> list[bool]:
    """Flag the blocks to remove according to the rules in :class:`RepetitionConfig`."""
    body_range, paragraph_path = _find_page_specific_body(blocks, site_wide)
    child_indices = [
        index for index, block in enumerate(blocks) if block.parent == body_range
    ] or [-1]

    def is_boilerplate(index: int, block: Block) -> bool:
        if block.zone == ARTICLE:
            return site_wide[index] and paragraph_path not in (None, block.path)
        in_body = block.is_title or child_indices[0] <= index <= child_indices[-1]
        return site_wide[index] if in_body else repeated[index]

    return [is_boilerplate(index, block) for index, block in enumerate(blocks)]


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Filter out structural boilerplate and blocks outside the article.

    If the markup declares no article, it is assumed to extend from the title to the end of the
    last element containing paragraphs with the same DOM path as the body's.
    """
    content_blocks = [block for block in blocks if not block.furniture]
    for zone in (ARTICLE, MAIN):
        zone_blocks = [block for block in content_blocks if block.zone >= zone]
        if any(block.is_title for block in zone_blocks) or 4 * _count_chars(
            zone_blocks
        ) > _count_chars(content_blocks):
            return zone_blocks
    _, paragraph_path = _find_body(content_blocks)
    parent_ranges = [
        block.parent for block in content_blocks if paragraph_path in (None, block.path)
    ]
    start = min((parent.start for parent in parent_ranges), default=0)
    end = max((parent.stop for parent in parent_ranges), default=0)
    title_indices = [
        block.number
        for block in content_blocks
        if block.is_title and block.number < end
    ]
    return [
        block
        for block in content_blocks
        if min([start, *title_indices[-1:]]) <= block.number < end
    ]


def _find_body(content_blocks: list[Block]) -> tuple[range | None, int | None]:
    """Group non-title blocks by ``(parent, path)`` and return the key with the most text."""
    char_counts: Counter[tuple[range, int]] = Counter()
    for block in content_blocks:
        if not block.is_title:
            char_counts[block.parent, block.path] += len(block.text)
    return max(char_counts, key=char_counts.get, default=(None, None))


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
