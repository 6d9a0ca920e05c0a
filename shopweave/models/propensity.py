"""Predict churn and high-value purchase propensity for the quarter starting at a cutoff.

Both models are trained on features as of one quarter before the cutoff, with labels from the
intervening quarter. They then score features computed as of the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_date
from shopweave.functions.scoring import is_high_value
from shopweave.models.training import expand_by_cutoff, fit_linear, assemble_features
from shopweave.plans.customer.engagement import explode_sessions
from shopweave.plans.customer.web import with_txn_date
from shopweave.workspace import checkpoint

_HISTORY_AGGREGATES = {
    "purchases": "count_if(is_purchase AND quarter < 0)",
    "purchases_3m": "count_if(is_purchase AND quarter = -1)",
    "purchases_6m": "count_if(is_purchase AND quarter IN (-1, -2))",
    "days_since_purchase": "min(age) FILTER (WHERE is_purchase)",
    "prior_high_value": "count_if(is_high_value AND quarter < 0)",
    "log_amount": "avg(log1p(greatest(txn_amount, 0))) FILTER (WHERE is_purchase AND quarter < 0)",
    "sessions": "count_if(NOT is_purchase AND quarter < 0)",
    "sessions_3m": "count_if(NOT is_purchase AND quarter = -1)",
    "sessions_6m": "count_if(NOT is_purchase AND quarter IN (-1, -2))",
    "days_idle": "min(age)",
    "days_active": "max(age) - min(age)",
}

_LABEL_AGGREGATES = {
    "churned": "count_if(is_purchase AND quarter = 0) = 0",
    "bought_high_value": "count_if(is_high_value AND quarter = 0) > 0",
}

# Lifetime counts grow between the training and scoring cutoffs, so they are only used in ratios.
_FEATURES = [
    "log1p(purchases_3m)",
    "log1p(purchases_6m)",
    "log1p(days_since_purchase)",
    "prior_high_value / (purchases + 1)",
    "log_amount",
    "sessions > 0",
    "log1p(sessions_3m)",
    "log1p(sessions_6m)",
    "log1p(days_idle)",
    # Expected number of visits since the last one, given the customer's historical visit rate.
    "log1p(days_idle * (purchases + sessions) / (days_active + 90))",
]


def predict_churn(
    transactions: DataFrame, logs: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Return each existing buyer's probability of no purchase next quarter, and the actual outcome."""
    scored = _train_and_predict(transactions, logs, cutoff, "churned", model_dir)
    return scored.select(
        "customer_id", "churned", F.col("prediction").alias("churn_probability")
    )


def high_value_purchase(
    transactions: DataFrame, logs: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Return each existing buyer's next-quarter high-value purchase probability and actual outcome."""
    scored = _train_and_predict(
        transactions, logs, cutoff, "bought_high_value", model_dir
    )
    return scored.selectExpr(
        "customer_id",
        "prior_high_value",
        "bought_high_value",
        "prediction AS propensity",
    )


def _train_and_predict(
    transactions: DataFrame,
    logs: DataFrame,
    cutoff: date,
    label_column: str,
    model_dir: str,
) -> DataFrame:
    snapshots = checkpoint(
        expand_by_cutoff(_build_events(transactions, logs), cutoff, [0, 3])
        .groupBy("customer_id", "months_back")
        .agg(
            *(
                F.expr(expr).alias(name)
                for name, expr in (_HISTORY_AGGREGATES | _LABEL_AGGREGATES).items()
            )
        )
        .filter("purchases > 0")
    )
    training = snapshots.filter("months_back > 0")
    model = fit_linear(training, _FEATURES, F.col(label_column), "binomial", model_dir)
    return model.transform(
        assemble_features(snapshots.filter("months_back = 0"), _FEATURES)
    )


def _build_events(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    purchases = with_txn_date(transactions).select(
        "customer_id",
        F.col("txn_date").alias("day"),
        F.lit(True).alias("is_purchase"),
        "txn_amount",
        is_high_value("txn_amount").alias("is_high_value"),
    )
    sessions = explode_sessions(logs, "customer_id", "session_date").select(
        "customer_id",
        parse_date("session_date").alias("day"),
        F.lit(False).alias("is_purchase"),
    )
    return purchases.unionByName(sessions, allowMissingColumns=True)
