"""Product recommendations from implicit-feedback matrix factorisation.

The model is trained on all purchases before the cutoff (Hu, Koren and Volinsky, 2008).
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.models.training import save_and_reload
from shopweave.operators.inner_products import top_items_per_user
from shopweave.operators.joins import lookup_join
from shopweave.operators.ordered import with_row_number
from shopweave.plans.retail.clean import (
    filter_known_customers,
    filter_purchases,
    with_invoice_day,
)
from shopweave.session import run_concurrently
from shopweave.workspace import checkpoint

_RATINGS_PER_BLOCK = 2_000_000


def recommend(
    lines: DataFrame, cutoff: date, model_dir: str, top_k: int = 10
) -> DataFrame:
    """Recommend the ``top_k`` unpurchased products for each customer who bought before ``cutoff``.

    ``bought_later`` indicates whether the customer bought the product on or after the cutoff.
    """
    interactions = checkpoint(
        with_invoice_day(
            filter_purchases(filter_known_customers(lines)).filter(
                "product_id IS NOT NULL"
            )
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.count_if(F.col("day") < cutoff).alias("times"),
            (F.max("day") >= cutoff).alias("bought_later"),
        )
    )
    training = interactions.filter("times > 0")
    users, items, rating_count = run_concurrently(
        lines.sparkSession,
        lambda: _assign_integer_ids(training, "customer_id", "user"),
        lambda: _assign_integer_ids(training, "product_id", "item"),
        training.count,
    )
    if not rating_count:
        return training.selectExpr(
            "customer_id", "1 AS rec_rank", "product_id", "bought_later"
        )
    encoded = lookup_join(
        lookup_join(training, users, ["customer_id"]), items, ["product_id"]
    )
    ratings = checkpoint(
        encoded.select("user", "item", F.log1p("times").alias("rating"))
    )

    num_blocks = 4 + rating_count // _RATINGS_PER_BLOCK
    # This rank performed best in a backtest that used only data before the cutoff.
    estimator = ALS(rank=16, maxIter=8, regParam=0.1, implicitPrefs=True, seed=0)
    model = save_and_reload(estimator.setNumBlocks(num_blocks).fit(ratings), model_dir)

    top_items = top_items_per_user(model.userFactors, model.itemFactors, ratings, top_k)
    recommendations = lookup_join(
        lookup_join(top_items, users, ["user"]), items, ["item"]
    )
    return recommendations.join(
        interactions, ["customer_id", "product_id"], "left"
    ).selectExpr(
        "customer_id",
        "rank AS rec_rank",
        "product_id",
        "bought_later IS TRUE AS bought_later",
    )


def _assign_integer_ids(
    df: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    ids = with_row_number(
        df.select(input_column).distinct(), [input_column], output_column
    )
    return ids.withColumn(output_column, F.col(output_column).cast("int"))
