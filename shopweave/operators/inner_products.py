"""Maximum inner product search: top-k items per user under a factor model, without a cross join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import anti_join
from shopweave.operators.ordered import with_row_number
from shopweave.operators.ranking import top_per_group
from shopweave.workspace import checkpoint

# Maximum number of item vectors to broadcast at a time.
ITEMS_PER_PASS = 50_000

_L2_NORM_SQL = (
    "sqrt(aggregate(features, 0D, (total, value) -> total + double(value) * value))"
)
_SCORE_SCHEMA = "user int, item int, score double"


def top_items_per_user(
    users: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each ``user``, with ``score`` and ``rank``.

    Users and items have an ``id`` and ``features``; ``excluded`` lists (``user``, ``item``) pairs.

    Items are scored in passes, in descending order of L2 norm. An inner product is bounded by the
    product of the norms (Cauchy-Schwarz), so users whose top k can no longer change are pruned from
    later passes. The result is exact, and most users are never scored against the long tail.
    """
    spark = users.sparkSession
    items_with_norm = items.selectExpr(
        "id AS item", "features", f"{_L2_NORM_SQL} AS length"
    )
    items = with_row_number(items_with_norm, [F.desc("length"), "item"], "place")
    users = users.selectExpr("id AS user", "features", f"{_L2_NORM_SQL} AS length")
    top_items = spark.createDataFrame([], f"{_SCORE_SCHEMA}, rank int").limit(0)
    for start in range(0, items.count(), items_per_pass):
        item_batch = items.withColumn("place", F.col("place") - start - 1).filter(
            F.col("place").between(0, items_per_pass - 1)
        )
        vectors = item_batch.toArrow().sort_by("place")
        if start:
            top_items = checkpoint(top_items)
            kth_scores = top_items.filter(F.col("rank") == k).join(users, "user")
            exceeds_bound = (
                F.col("score") > F.col("length") * vectors["length"][0].as_py()
            )
            users = checkpoint(
                anti_join(users, kth_scores.filter(exceeds_bound), ["user"])
            )
            if users.isEmpty():
                break
        excluded_indices = (
            excluded.join(F.broadcast(item_batch.select("item", "place")), "item")
            .groupBy("user")
            .agg(F.collect_list("place").alias("skipped"))
        )
        scored = _score_items(users.join(excluded_indices, "user", "left"), vectors, k)
        candidates = top_items.drop("rank").union(scored)
        top_items = top_per_group(
            candidates, ["user"], [F.desc("score"), "item"], k, "rank"
        )
    return top_items


def _score_items(users: DataFrame, vectors: pa.Table, k: int) -> DataFrame:
    """Return each user's top ``k`` items in ``vectors``, excluding the indices in ``skipped``."""
    broadcast_items = users.sparkSession.sparkContext.broadcast(
        (vectors["item"].to_numpy(), np.array(vectors["features"].to_pylist()))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_factors = broadcast_items.value
        limit = min(k, len(item_ids))
        # Score users in chunks to cap the score matrix at a few million entries.
        chunk_size = max(1, 4_000_000 // len(item_ids))
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            scores = (
                chunk["features"].flatten().to_numpy().reshape(len(chunk), -1)
                @ item_factors.T
            )
            excluded_indices = chunk["skipped"]
            row_indices = np.repeat(
                np.arange(len(chunk)), excluded_indices.value_lengths().fill_null(0)
            )
            scores[row_indices, excluded_indices.flatten().to_numpy()] = -np.inf
            top_indices = np.argpartition(-scores, limit - 1, axis=1)[:, :limit]
            top_scores = np.take_along_axis(scores, top_indices, axis=1).ravel()
            result = {
                "user": np.repeat(chunk["user"].to_numpy(), limit),
                "item": item_ids[top_indices.ravel()],
                "score": top_scores,
            }
            yield pa.record_batch(result).filter(pa.array(np.isfinite(top_scores)))

    return users.mapInArrow(score_batches, _SCORE_SCHEMA)
