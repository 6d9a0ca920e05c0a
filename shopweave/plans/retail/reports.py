"""Summary reports generated for each retail load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.money import sum_amounts, to_amount
from shopweave.plans.retail.clean import filter_known_customers


def top_countries(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by line count. Null countries form their own group."""
    counts = lines.groupBy("country").agg(F.count("*").alias("transaction_count"))
    return counts.orderBy(
        F.desc("transaction_count"), F.asc_nulls_last("country")
    ).limit(limit)


def top_spenders(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top known customers by spending, net of returns."""
    spending = to_amount(sum_amounts("total_amount")).alias("total_spending")
    totals = filter_known_customers(lines).groupBy("customer_id").agg(spending)
    return totals.orderBy(F.desc("total_spending"), "customer_id").limit(limit)
