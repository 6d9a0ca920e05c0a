"""Level-wise frequent itemset mining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import semi_join
from shopweave.workspace import checkpoint


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each itemset (sorted ``items``) with support (``baskets``) of at least ``min_baskets``.

    ``basket_items`` holds distinct (``basket``, ``item``) rows and should be materialized.

    An itemset is a prefix plus a last item. Candidates are generated only from two frequent
    itemsets that share a prefix and a basket. Infrequent items are pruned before a basket is
    collected into an array, so row size is bounded by the number of frequent items rather than the
    basket size. Unlike FP-growth, this holds no tree in memory: each level is an aggregation and a
    semi join.
    """
    itemset_key = ["prefix", "item"]
    occurrences = basket_items.withColumn("prefix", F.slice(F.array("item"), 1, 0))
    levels = []
    while True:
        counts = occurrences.groupBy(itemset_key).agg(F.count("*").alias("baskets"))
        levels.append(checkpoint(counts.filter(F.col("baskets") >= min_baskets)))
        prefix_groups = checkpoint(
            semi_join(occurrences, levels[-1], itemset_key)
            .groupBy("basket", "prefix")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .filter("size(items) > 1")
        )
        if prefix_groups.isEmpty():
            itemsets = reduce(DataFrame.union, levels)
            return itemsets.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
        occurrences = prefix_groups.selectExpr(
            "*", "posexplode(items) AS (place, item)"
        ).selectExpr(
            "basket",
            "array_append(prefix, item) AS prefix",
            "explode(slice(items, place + 2, size(items))) AS item",
        )
