"""Retail forecasts: weekly demand per product and quarterly spending per customer."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.money import sum_amounts, to_amount
from shopweave.models.training import expand_by_cutoff, fit_linear, assemble_features
from shopweave.operators.sizing import with_scaled_shuffle_partitions
from shopweave.plans.retail.clean import (
    filter_known_customers,
    filter_purchases,
    with_invoice_day,
)
from shopweave.workspace import checkpoint

_WEEKS_PER_YEAR = 52
_RECENT_WEEKS = 13

_SPEND_FEATURES = [
    "log1p(previous_spend)",
    "log1p(earlier_spend)",
    "log1p(lifetime_spend * 90 / (days_known + 90))",
    "log1p(shopping_days * 90 / (days_known + 90))",
    "log1p(days_idle)",
    # Expected number of visits since the last one, given the customer's historical visit rate.
    "log1p(days_idle * shopping_days / (days_known + 90))",
]


def forecast_demand(lines: DataFrame, first_week: date, weeks: int = 4) -> DataFrame:
    """Return weekly forecast and actual units from ``first_week`` for each previously sold product.

    Most products sell too rarely to estimate their own seasonality, so total shop traffic is
    forecast and then allocated to products by their recency-weighted share. Because orders contain
    multiple units, median weekly demand, which minimises absolute error, is about half an average
    order below the mean. The forecast is adjusted accordingly.
    """
    return with_scaled_shuffle_partitions(
        lines, lambda df: _forecast_weekly_demand(df, first_week, weeks)
    )


def _forecast_weekly_demand(
    lines: DataFrame, first_week: date, weeks: int
) -> DataFrame:
    week = F.floor(F.datediff("day", F.lit(first_week)) / 7).alias("week")
    weekly_sales = checkpoint(
        with_invoice_day(filter_purchases(lines).filter("product_id IS NOT NULL"))
        .groupBy("product_id", week)
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("orders"))
    )
    # Safe to collect: there is only one row per week of history.
    traffic = dict(
        weekly_sales.filter("week < 0").groupBy("week").agg(F.sum("orders")).collect()
    )
    weighted_traffic = sum(
        orders * 2 ** (w / _WEEKS_PER_YEAR) for w, orders in traffic.items()
    )

    weight = F.when(F.col("week") < 0, F.pow(F.lit(2), F.col("week") / _WEEKS_PER_YEAR))
    weighted_units = F.sum(weight * F.col("units"))
    share = F.try_divide(weighted_units, F.lit(weighted_traffic))
    avg_order_size = F.try_divide(weighted_units, F.sum(weight * F.col("orders")))
    weekly_forecasts = [
        F.struct(
            F.date_add(F.lit(first_week), 7 * week_offset).alias("week_start"),
            F.expr(f"sum(IF(week = {week_offset}, units, 0))").alias("actual_units"),
            F.greatest(
                share * _forecast_traffic(traffic, week_offset) - avg_order_size / 2,
                F.lit(0.0),
            ).alias("forecast_units"),
        )
        for week_offset in range(weeks)
    ]
    products = weekly_sales.groupBy("product_id").agg(
        F.min("week").alias("first_sold"), F.array(*weekly_forecasts).alias("outlook")
    )
    return products.filter("first_sold < 0").select("product_id", F.inline("outlook"))


def _forecast_traffic(traffic: Mapping[int, int], week: int) -> float:
    """Return recent mean traffic, scaled by last year's seasonal factor for ``week`` if available."""

    def mean_traffic(start: int, stop: int) -> float:
        return fmean(traffic.get(past_week, 0) for past_week in range(start, stop))

    first_week = min(traffic, default=-1)
    recent_mean = mean_traffic(max(first_week, -_RECENT_WEEKS), 0)
    prior_year_mean = mean_traffic(-_WEEKS_PER_YEAR - _RECENT_WEEKS, -_WEEKS_PER_YEAR)
    if first_week > -_WEEKS_PER_YEAR - _RECENT_WEEKS or not prior_year_mean:
        return recent_mean
    return (
        recent_mean
        * mean_traffic(week - _WEEKS_PER_YEAR - 1, week - _WEEKS_PER_YEAR + 2)
        / prior_year_mean
    )


def forecast_spending(lines: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Return each existing buyer's predicted and actual spend for the quarter starting at ``cutoff``.

    The model predicts log spend. It is trained on the previous quarter and, to capture
    seasonality, on the same quarter of the previous year.
    """
    daily_spend = (
        with_invoice_day(filter_purchases(filter_known_customers(lines)))
        .groupBy("customer_id", "day")
        .agg(to_amount(sum_amounts("total_amount")).alias("amount"))
    )
    period_filters = {
        "actual_spend": "quarter = 0",
        "previous_spend": "quarter = -1",
        "earlier_spend": "quarter = -2",
        "lifetime_spend": "quarter < 0",
    }
    snapshots = checkpoint(
        expand_by_cutoff(daily_spend, cutoff, [0, 3, 12])
        .groupBy("customer_id", "months_back")
        .agg(
            *(
                to_amount(sum_amounts(F.expr(f"IF({condition}, amount, NULL)"))).alias(
                    name
                )
                for name, condition in period_filters.items()
            ),
            F.count("age").alias("shopping_days"),
            F.min("age").alias("days_idle"),
            F.max("age").alias("days_known"),
        )
        .filter("shopping_days > 0")
    )
    training = snapshots.filter("months_back > 0")
    model = fit_linear(
        training, _SPEND_FEATURES, F.log1p("actual_spend"), "gaussian", model_dir
    )
    scored = model.transform(
        assemble_features(snapshots.filter("months_back = 0"), _SPEND_FEATURES)
    )
    predicted_spend = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_spend"
    )
    return scored.select(
        "customer_id", "previous_spend", "actual_spend", predicted_spend
    )
