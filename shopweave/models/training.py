"""Shared helpers for feature preparation and model training."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def save_and_reload(model: Model, model_dir: str) -> Model:
    """Save a model and reload it, so that scoring uses exactly what was persisted."""
    model.write().overwrite().save(model_dir)
    return type(model).load(model_dir)


def assemble_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a ``features`` vector column built from SQL expressions, replacing nulls with 0."""
    features_sql = ", ".join(f"zeroifnull(double({feature}))" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def examples(
    df: DataFrame, features: Sequence[str], label: Column, classes: int
) -> DataFrame:
    """Build a training set with ``features``, ``label`` and ``weight`` columns.

    One low-weight synthetic row per class acts as a prior. It lets a model be fitted with finite
    coefficients even when the training data is empty or is missing a class.
    """
    prior = assemble_features(
        df.sparkSession.range(classes, numPartitions=1), ["0"] * len(features)
    )
    observed = assemble_features(df, features).select(
        "features", label.cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    return observed.union(
        prior.select("features", F.col("id").cast("double"), F.lit(1e-3))
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], label: Column, family: str, model_dir: str
) -> Model:
    """Fit, save and reload a 'binomial' or 'gaussian' GLM that outputs ``prediction``.

    With so few features, least squares needs a few passes where gradient descent needs dozens.
    """
    train_df = examples(df, features, label, classes=2).persist()
    try:
        estimator = GeneralizedLinearRegression(
            family=family, regParam=1e-3, weightCol="weight"
        )
        return save_and_reload(estimator.fit(train_df), model_dir)
    finally:
        train_df.unpersist()


def expand_by_cutoff(
    events: DataFrame, cutoff: date, months_back: Sequence[int]
) -> DataFrame:
    """Replicate events for each as-of date, given as a number of months before the cutoff.

    Events must have a ``day`` column. Adds ``months_back``; ``age``, the days from the event to the
    as-of date (null for events on or after it); and ``quarter``, which is 0 for the three months
    starting at the as-of date, -1 for the three before it, and so on. Models train on the earlier
    as-of dates and score the latest.
    """
    as_of_date = F.add_months(F.lit(cutoff), -F.col("months_back"))
    days_before = F.datediff(as_of_date, "day")
    return events.withColumn(
        "months_back", F.explode(F.lit(list(months_back)))
    ).withColumns(
        {
            "age": F.when(days_before > 0, days_before),
            "quarter": F.floor(F.months_between("day", as_of_date) / 3),
        }
    )
