"""Detect likely data entry errors in cleaned retail lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.operators.joins import left_join
from shopweave.operators.sizing import broadcast_if_small
from shopweave.plans.retail.clean import filter_known_customers
from shopweave.session import run_concurrently
from shopweave.workspace import checkpoint, materialize

# Histogram bin width for log values (about 1%), which bounds the number of bins per group.
_LOG_BIN_WIDTH = 0.01
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def detect_anomalous_lines(
    lines: DataFrame, min_factor: float = 5, num_stddevs: float = 4, min_lines: int = 5
) -> DataFrame:
    """Return lines with an unusually high or low price, or an unusually high quantity.

    Data entry errors are multiplicative, so values are compared on a log scale using medians and
    quartiles, which are robust to outliers. The expected price is the product's median. The
    expected quantity is the product's median, scaled by how much the customer typically buys
    relative to others, so wholesalers' bulk orders are not flagged. Each product or customer
    baseline requires at least ``min_lines`` lines.

    A value is an outlier if it deviates by more than both a factor of ``min_factor`` and
    ``num_stddevs`` robust standard deviations. ``severity`` is its deviation divided by that
    threshold.
    """
    lines = checkpoint(lines)
    log_scaled = lines.withColumns(
        {
            "log_price": F.log("unit_price"),
            "log_units": F.log(F.abs(F.col("quantity") * 1.0)),
        }
    )
    price_stats, quantity_stats = run_concurrently(
        lines.sparkSession,
        lambda: _compute_robust_stats(
            log_scaled, "product_id", F.col("log_price"), "price", min_lines
        ),
        lambda: _compute_robust_stats(
            log_scaled, "product_id", F.col("log_units"), "lot", min_lines
        ),
    )
    product_stats = materialize(price_stats.join(quantity_stats, "product_id", "full"))
    enriched = left_join(log_scaled, broadcast_if_small(product_stats), ["product_id"])
    residual = F.col("log_units") - F.col("lot")
    customer_stats = _compute_robust_stats(
        filter_known_customers(enriched), "customer_id", residual, "appetite", min_lines
    )
    expected_log_units = F.col("lot") + F.zeroifnull("appetite")

    def score_deviation(deviation: Column, *stddev_columns: str) -> Column:
        thresholds = [num_stddevs * F.col(column) for column in stddev_columns]
        return deviation / F.greatest(F.lit(math.log(min_factor)), *thresholds)

    price_score = score_deviation(F.col("log_price") - F.col("price"), "price_scatter")
    quantity_score = score_deviation(
        F.col("log_units") - expected_log_units, "lot_scatter", "appetite_scatter"
    )
    scores = {
        "price_too_high": price_score,
        "price_too_low": -price_score,
        "quantity_too_high": quantity_score,
    }
    reasons = [F.when(score > 1, reason) for reason, score in scores.items()]
    # Prefilter before the customer join: a line that is normal even under the lowest customer
    # baseline cannot be an outlier.
    min_offset = min(customer_stats.agg(F.min("appetite")).first()[0] or 0.0, 0.0)
    max_quantity_score = score_deviation(
        F.col("log_units") - (F.col("lot") + min_offset), "lot_scatter"
    )
    candidates = enriched.filter((F.abs(price_score) > 1) | (max_quantity_score > 1))
    scored = left_join(candidates, customer_stats, ["customer_id"]).select(
        *lines.columns,
        F.round(F.exp("price"), 2).alias("usual_price"),
        F.round(F.exp(expected_log_units), 1).alias("usual_quantity"),
        F.concat_ws(",", *reasons).alias("reason"),
        F.greatest(*scores.values()).alias("severity"),
    )
    return scored.filter("severity > 1")


def _compute_robust_stats(
    df: DataFrame, key: str, log_value: Column, name: str, min_lines: int
) -> DataFrame:
    """Estimate the median (``name``) and IQR-based standard deviation (``<name>_scatter``) per key."""
    histogram = (
        df.filter(log_value.isNotNull())
        .groupBy(key, F.floor(log_value / _LOG_BIN_WIDTH).alias("step"))
        .agg(F.count("*").alias("lines"), F.min(log_value).alias("value"))
    )
    window = Window.partitionBy(key)
    cumulative_share = F.sum("lines").over(window.orderBy("step")) / F.sum(
        "lines"
    ).over(window)

    def quantile(fraction: float) -> Column:
        return F.min(F.when(F.col("share") >= fraction, F.col("value")))

    stats = (
        histogram.withColumn("share", cumulative_share)
        .groupBy(key)
        .agg(
            F.sum("lines").alias("lines"),
            quantile(0.5).alias(name),
            ((quantile(0.75) - quantile(0.25)) / _IQR_PER_STDDEV).alias(
                f"{name}_scatter"
            ),
        )
    )
    return materialize(stats.filter(F.col("lines") >= min_lines).drop("lines"))
