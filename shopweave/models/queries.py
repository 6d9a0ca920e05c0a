"""Entry points that train and backtest the models on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopweave.models import (
    anomalies,
    forecasts,
    profiles,
    propensity,
    recommendations,
    refunds,
)
from shopweave.plans.customer.queries import read_curated, read_sources
from shopweave.plans.customer.web import current_transactions
from shopweave.plans.retail.queries import read_clean_lines
from shopweave.sources.tables import web_customers
from shopweave.workspace import Workspace

# The backtests hold out the last quarter of 2025, or its last four full weeks for weekly demand.
CUTOFF = date(2025, 10, 1)
FIRST_FORECAST_WEEK = date(2025, 12, 1)


def _model_dir(spark: SparkSession) -> str:
    return Workspace(spark, "model").folder


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return churn probabilities and actual outcomes for the quarter starting at ``cutoff``."""
    web, logs = read_sources(spark, data_dir)
    return propensity.predict_churn(
        current_transactions(web), logs, cutoff, _model_dir(spark)
    )


def high_value_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return high-value purchase probabilities and outcomes for the quarter starting at ``cutoff``."""
    web, logs = read_sources(spark, data_dir)
    transactions = current_transactions(web)
    return propensity.high_value_purchase(transactions, logs, cutoff, _model_dir(spark))


def refund_risk(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Return the refund probability and actual outcome of each transaction on or after ``cutoff``."""
    transactions = current_transactions(web_customers(spark, data_dir))
    return refunds.predict_refund_probabilities(transactions, cutoff, _model_dir(spark))


def loyalty_tier_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a loyalty tier for every customer with sessions."""
    return profiles.suggest_tiers(read_curated(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase behaviour and engagement."""
    return profiles.segment(read_curated(spark, data_dir), _model_dir(spark))


def retail_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased products per retail customer and flag those bought later."""
    return recommendations.recommend(
        read_clean_lines(spark, data_dir), cutoff, _model_dir(spark)
    )


def retail_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return four weeks of forecast and actual demand per product."""
    return forecasts.forecast_demand(read_clean_lines(spark, data_dir), first_week)


def retail_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual spend per retail customer for the quarter starting at ``cutoff``."""
    return forecasts.forecast_spending(
        read_clean_lines(spark, data_dir), cutoff, _model_dir(spark)
    )


def retail_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines whose price or quantity is a likely data entry error."""
    return anomalies.detect_anomalous_lines(read_clean_lines(spark, data_dir))
