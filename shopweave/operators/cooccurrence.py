"""Exact top-k item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import lookup_join, semi_join, anti_join
from shopweave.operators.ranking import top_per_group
from shopweave.workspace import materialize

# Baskets with more items than this are never collected into an array or exploded into item pairs.
LARGE_BASKET_THRESHOLD = 500


def top_cooccurring_items(
    basket_items: DataFrame,
    k: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """For each ``item``, return the ``k`` items (``other``) that share the most baskets with it.

    ``basket_items`` holds distinct (``basket``, ``item``) rows and should be materialized. The
    result also has the co-occurrence count (``together``) and ``rank``; ties go to the smaller item.

    Pairs in regular baskets are counted directly, with bounded fan-out per row. Large baskets are
    still counted in full by :func:`_add_large_baskets`.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > large_basket_threshold)
    )
    pairs = _pair_counts(anti_join(basket_items, large_baskets, ["basket"]))
    large_basket_items = semi_join(basket_items, large_baskets, ["basket"])
    return _top_pairs_per_item(
        _add_large_baskets(pairs, large_basket_items, k, large_basket_threshold), k
    )


def _top_pairs_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["item"], [F.desc("together"), "other"], k, "rank")


def _pair_counts(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    unique_pairs = (
        baskets.selectExpr("items", "posexplode(items) AS (place, item)")
        .selectExpr("item", "explode(slice(items, place + 2, size(items))) AS other")
        .groupBy("item", "other")
        .agg(F.count("*").alias("together"))
    )
    return unique_pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "together"
    )


def _add_large_baskets(
    pairs: DataFrame, basket_items: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Add large-basket counts to ``pairs``, plus top-k candidates found only in large baskets.

    Items in exactly the same large baskets form an equivalence class, and overlaps are counted
    between classes, so one basket holding the whole catalogue yields a single class. Pairs that
    share no regular basket are ranked only by class overlap and item ID, so only the smallest IDs
    in each class can reach the top k. ``k + 1`` are kept because they may include the item itself.
    """
    signature = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    )
    classes = materialize(basket_items.groupBy("item").agg(signature.alias("class")))
    other_classes = classes.toDF("other", "other_class")

    basket_classes = (
        lookup_join(basket_items, classes, ["item"], "inner")
        .select("basket", "class")
        .distinct()
    )
    overlaps = materialize(_class_overlaps(basket_classes, block_size))
    smallest_items = top_per_group(
        other_classes, ["other_class"], ["other"], k + 1, "place"
    )
    class_candidates = lookup_join(overlaps, smallest_items, ["other_class"], "inner")
    top_per_class = top_per_group(
        class_candidates, ["class"], [F.desc("shared"), "other"], k + 1, "place"
    )
    large_basket_pairs = lookup_join(classes, top_per_class, ["class"], "inner").filter(
        "item != other"
    )

    pairs_with_classes = lookup_join(
        lookup_join(pairs, classes, ["item"]), other_classes, ["other"]
    )
    pair_totals = lookup_join(
        pairs_with_classes, overlaps, ["class", "other_class"]
    ).selectExpr("item", "other", "together + zeroifnull(shared) AS together")
    candidates = _top_pairs_per_item(pair_totals, k).drop("rank")
    return (
        candidates.union(large_basket_pairs.select("item", "other", "shared"))
        .groupBy("item", "other")
        .agg(F.max("together").alias("together"))
    )


def _class_overlaps(basket_classes: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets ``shared`` by each pair of classes, using a blockwise self-join."""
    block_counts = basket_classes.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    left = lookup_join(basket_classes, block_counts, ["basket"]).selectExpr(
        "basket",
        "class",
        "pmod(xxhash64(class), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other_block",
    )
    right = left.toDF("basket", "other_class", "other_block", "block")
    class_pairs = lookup_join(left, right, ["basket", "block", "other_block"], "inner")
    return class_pairs.groupBy("class", "other_class").agg(F.count("*").alias("shared"))
