"""Market basket analysis: product co-occurrence and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.cooccurrence import top_cooccurring_items
from shopweave.operators.itemsets import frequent_itemsets
from shopweave.operators.joins import lookup_join
from shopweave.operators.ordered import with_row_number
from shopweave.plans.retail.clean import filter_purchases
from shopweave.workspace import checkpoint, materialize


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products (``item``) per invoice (``basket``) and the basket count."""
    purchases = filter_purchases(lines).filter(
        "invoice_id IS NOT NULL AND product_id IS NOT NULL"
    )
    basket_items = checkpoint(
        purchases.selectExpr("invoice_id AS basket", "product_id AS item").distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def bought_together(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's ``top_n`` most co-purchased products, with confidence and lift."""
    basket_items, basket_count = _build_baskets(lines)
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    # Encode product codes as order-preserving integers, which are cheaper to shuffle.
    products = materialize(with_row_number(item_counts, ["item"], "number"))
    encoded = lookup_join(basket_items, products, ["item"]).selectExpr(
        "basket", "number AS item"
    )
    pairs = top_cooccurring_items(encoded, top_n)
    pairs = lookup_join(pairs, products.toDF("item", "product_id", "baskets"), ["item"])
    other_products = products.toDF("other", "other_product_id", "other_baskets")
    pairs = lookup_join(pairs, other_products, ["other"])
    confidence = F.col("together") / F.col("baskets")
    return pairs.select(
        "product_id",
        F.col("rank").alias("pair_rank"),
        "other_product_id",
        "together",
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("other_baskets")).alias("lift"),
    )


def bundle_candidates(
    lines: DataFrame, one_in: int = 500, min_baskets: int = 10
) -> DataFrame:
    """Return itemsets with support >= ``1 / one_in`` and a basket count >= ``min_baskets``."""
    basket_items, basket_count = _build_baskets(lines)
    min_support_count = max(min_baskets, math.ceil(basket_count / one_in))
    return frequent_itemsets(basket_items, min_support_count).select(
        F.array_join("items", "|").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / basket_count).alias("support"),
    )
