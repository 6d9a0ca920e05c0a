"""Customer profiling models: loyalty tier prediction and segmentation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.models.training import examples, save_and_reload, assemble_features
from shopweave.session import run_concurrently
from shopweave.workspace import checkpoint

TIERS = ["bronze", "silver", "gold", "platinum"]

METRIC_COLUMNS = [
    "txn_count",
    "high_value_count",
    "total_sessions",
    "total_engagement_sec",
    "avg_pages_per_session",
]
_FEATURES = [f"log1p(greatest({metric}, 0))" for metric in METRIC_COLUMNS]


def _aggregate_behaviour(curated: DataFrame) -> DataFrame:
    engagement_columns = [
        "total_sessions",
        "total_engagement_sec",
        "avg_pages_per_session",
    ]
    return checkpoint(
        curated.groupBy("customer_id", "loyalty_tier", *engagement_columns).agg(
            F.count("txn_id").alias("txn_count"),
            F.count_if("is_high_value").alias("high_value_count"),
        )
    )


def suggest_tiers(curated: DataFrame, num_folds: int = 3) -> DataFrame:
    """Predict a loyalty tier from behavioural features for each customer with sessions.

    Customers are split into folds, and each fold is scored by a model trained on the labelled
    customers in the others. Agreement with the actual tiers therefore measures out-of-sample
    accuracy.
    """
    customers = _aggregate_behaviour(curated.filter("total_sessions > 0")).withColumn(
        "fold", F.pmod(F.xxhash64("customer_id"), F.lit(num_folds))
    )
    labelled = customers.filter(F.col("loyalty_tier").isin(TIERS))
    tier_idx = F.array_position(F.lit(TIERS), F.col("loyalty_tier")) - 1

    def predict_fold(fold: int) -> DataFrame:
        training = examples(
            labelled.filter(F.col("fold") != fold), _FEATURES, tier_idx, len(TIERS)
        )
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
            training
        )
        held_out = assemble_features(customers.filter(F.col("fold") == fold), _FEATURES)
        tier = F.get(F.lit(TIERS), F.col("prediction").cast("int")).alias(
            "predicted_tier"
        )
        return model.transform(held_out).select("customer_id", "loyalty_tier", tier)

    predictions = run_concurrently(
        curated.sparkSession,
        *(partial(predict_fold, fold) for fold in range(num_folds)),
    )
    return reduce(DataFrame.union, predictions)


def segment(
    curated: DataFrame, model_dir: str, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Cluster customers on their standardised, log-transformed metrics.

    K-means can converge to a poor local optimum, so the best of ``num_inits`` runs is kept. The
    scaler and cluster centres are saved as one pipeline model. If all customers have identical
    features, training is skipped and all are assigned to segment 0.
    """
    customers = assemble_features(_aggregate_behaviour(curated), _FEATURES)
    any_feature_varies = " OR ".join(
        f"min({feature}) < max({feature})" for feature in _FEATURES
    )
    if not customers.selectExpr(any_feature_varies).first()[0]:
        return customers.select(
            "customer_id", *METRIC_COLUMNS, F.lit(0).alias("segment")
        )
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="point").fit(
        customers
    )
    points = scaler.transform(customers).select("point").persist()
    try:
        params = dict(
            featuresCol="point", predictionCol="segment", maxIter=100, tol=5e-3
        )
        fit_tasks = [
            partial(KMeans(k=num_segments, seed=seed, **params).fit, points)
            for seed in range(num_inits)
        ]
        models = run_concurrently(curated.sparkSession, *fit_tasks)
    finally:
        points.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    model = save_and_reload(PipelineModel([scaler, best_model]), model_dir)
    return model.transform(customers).select("customer_id", *METRIC_COLUMNS, "segment")
