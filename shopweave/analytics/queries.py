"""Entry points that run each report on a directory of source tables.

The underlying functions take curated rows or clean lines as a DataFrame, so they can also run
against a published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopweave.analytics import (
    baskets,
    customers,
    estimates,
    identity,
    retail,
    sessions,
)
from shopweave.analytics.fuzzy_matching import find_fuzzy_duplicates
from shopweave.plans.customer.curate import curated_rows
from shopweave.plans.customer.queries import publish_curated, read_curated, read_sources
from shopweave.plans.customer.web import current_transactions
from shopweave.plans.retail.queries import read_clean_lines
from shopweave.sinks.catalog import replace_table
from shopweave.sinks.files import stage
from shopweave.sources.tables import engagement_logs, web_customers
from shopweave.workspace import Workspace


def region_top_customers(
    spark: SparkSession, data_dir: str, region: str = "EAST"
) -> DataFrame:
    """Return the 20 most engaged customers per tier from one partition of the published table."""
    return customers.get_top_customers(
        spark.table(publish_curated(spark, data_dir)), region
    )


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table for dashboards and models, with one row per customer."""
    features = customers.customer_features(read_curated(spark, data_dir))
    return replace_table(
        features, Workspace(spark, "customers").table("customer_features")
    )


def revenue_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed and refunded amounts per currency by region, month and category."""
    return customers.revenue_rollup(
        current_transactions(web_customers(spark, data_dir))
    )


def loyalty_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loyalty tiers of each region by engagement and high-value purchases."""
    return customers.tier_summary(read_curated(spark, data_dir))


def engagement_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchase activity by engagement score decile."""
    return customers.score_deciles(read_curated(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase retention for each signup cohort."""
    return customers.cohort_retention(web_customers(spark, data_dir))


def newsletter_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-channel contact lists of currently opted-in engaged or high-value customers."""
    web, logs = read_sources(spark, data_dir)
    contacts = customers.build_audience(web, curated_rows(web, logs))
    return customers.export_audience(contacts, Workspace(spark, "audience").folder)


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unified id to accounts that share an email or phone."""
    return identity.unified_customers(web_customers(spark, data_dir))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on name and address to find likely duplicate accounts that exact keys miss."""
    return find_fuzzy_duplicates(web_customers(spark, data_dir))


def engagement_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly engagement score over a trailing three-month window."""
    return sessions.score_trend(engagement_logs(spark, data_dir))


def device_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sessions, time and active customers by device type and operating system."""
    return sessions.device_activity(engagement_logs(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that progress from a product page through the cart to checkout."""
    return sessions.build_conversion_funnel(engagement_logs(spark, data_dir))


def session_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the customer's latest session and prior engagement."""
    web, logs = read_sources(spark, data_dir)
    return sessions.attribute_purchases(current_transactions(web), logs)


def page_checkout_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor reaches checkout from each page."""
    return sessions.compute_checkout_probabilities(engagement_logs(spark, data_dir))


def retail_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country, with year-to-date and prior-year amounts."""
    return retail.monthly_revenue(read_clean_lines(spark, data_dir))


def retail_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines into invoice headers."""
    return retail.invoice_totals(read_clean_lines(spark, data_dir))


def retail_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product catalog from invoice lines."""
    return retail.product_catalog(read_clean_lines(spark, data_dir))


def retail_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net revenue within each country."""
    return retail.product_ranking(read_clean_lines(spark, data_dir))


def retail_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score known retail customers on recency, frequency and monetary value (RFM)."""
    return retail.rfm_scores(read_clean_lines(spark, data_dir))


def retail_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original sale."""
    return retail.match_returns(read_clean_lines(spark, data_dir))


def retail_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five products most often bought together with each product."""
    return baskets.bought_together(read_clean_lines(spark, data_dir))


def retail_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets of any size."""
    return baskets.bundle_candidates(read_clean_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per country and month, then estimate all totals from the sketches."""
    sketches = estimates.build_customer_sketches(read_clean_lines(spark, data_dir))
    return estimates.estimate_active_customers(
        stage(sketches, Workspace(spark, "sketches").folder)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency to compare with the shared high-value threshold."""
    return estimates.estimate_amount_quantiles(
        current_transactions(web_customers(spark, data_dir))
    )


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent three-page navigation paths."""
    return estimates.find_frequent_paths(engagement_logs(spark, data_dir))
