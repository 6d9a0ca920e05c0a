"""Approximate aggregations using sketches whose size is independent of the input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import format_month
from shopweave.functions.scoring import is_high_value
from shopweave.plans.customer.engagement import explode_sessions
from shopweave.plans.retail.clean import filter_known_customers, with_invoice_day

# 2**14 registers, at most 16 KB per sketch, give a standard error of about 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Number of groups used to pre-aggregate path sketches before the final merge.
_MERGE_GROUPS = 256

# The dimensions of each grain of the active customer report.
_GRAINS = {
    "country_month": ["country", "invoice_month"],
    "country": ["country"],
    "month": ["invoice_month"],
    "all": [],
}


def build_customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute a line count and a HyperLogLog sketch of customer ids per country and month."""
    dated_lines = with_invoice_day(filter_known_customers(lines))
    return dated_lines.groupBy(
        "country", format_month("day").alias("invoice_month")
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", _HLL_REGISTER_BITS).alias("customers"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by country, by month, by both and overall."""
    dimensions = _GRAINS["country_month"]
    # The grains are listed in the order of their grouping ids.
    grain = F.get(F.lit(list(_GRAINS)), F.grouping_id().cast("int"))
    totals = sketches.groupingSets(list(_GRAINS.values()), *dimensions).agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return totals.select("grain", *dimensions, "line_count", "approx_customers")


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per currency, with the exact share of high-value transactions."""
    probabilities = [percentile / 100 for percentile in percentiles]
    by_currency = (
        transactions.filter("txn_id IS NOT NULL")
        .groupBy("txn_currency")
        .agg(
            F.count("*").alias("txn_count"),
            F.avg(is_high_value("txn_amount").cast("int")).alias("high_value_share"),
            F.percentile_approx("txn_amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    percentile_amounts = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    )
    return by_currency.select(
        "*", percentile_amounts.alias("pct", "approx_amount")
    ).select("txn_currency", "pct", "txn_count", "high_value_share", "approx_amount")


def find_frequent_paths(logs: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find three-page navigation paths that account for at least ``1 / one_in`` of all paths.

    Each task builds a frequent-items sketch, so the long tail of rare paths is never shuffled.
    Tracking ``10 * one_in`` paths overestimates a count by less than a third of the threshold and
    never underestimates it, so there are no false negatives.
    """
    page_columns = ["page_1", "page_2", "page_3"]
    slice_exprs = [
        f"slice(pages_viewed, {start}, size(pages_viewed)) AS {name}"
        for start, name in enumerate(page_columns, 1)
    ]
    paths = (
        explode_sessions(logs, "pages_viewed")
        .selectExpr(*slice_exprs)
        .select(F.inline(F.arrays_zip(*page_columns)))
        .dropna()
        .select(
            F.to_json(F.array(*page_columns)).alias("route"),
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
        )
    )
    max_tracked = 10 * one_in
    partial_sketches = paths.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(route, {max_tracked}) AS sketch"),
        F.count("*").alias("routes"),
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("routes").alias("total_routes"),
    )
    top_paths = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_routes"
    )
    path = F.from_json("item", "array<string>")
    return top_paths.filter(F.col("count") * one_in >= F.col("total_routes")).select(
        *(path[index].alias(name) for index, name in enumerate(page_columns)),
        F.col("count").alias("approx_count"),
        "total_routes",
    )
