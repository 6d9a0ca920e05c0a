"""Small synthetic corpora and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ña ré öl".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row words hash score spans checksum content rank node host shard part digest".split()


def prose(rng: random.Random, words: int) -> str:
    syllables = (rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(words))
    return " ".join(map("".join, syllables))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = prose(rng, 1)
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return (
        spark.createDataFrame(list(rows), schema).coalesce(3).withColumns(extra_columns)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
