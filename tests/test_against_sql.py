"""Compare the output of every job expressible in SQL with its reference query, row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopweave.analytics import queries as analytics
from shopweave.plans.customer import queries as customer
from shopweave.plans.ingest import queries as ingest
from shopweave.plans.retail import queries as retail
from shopweave.quality import queries as quality
from shopweave.schemas import CURATED_TABLE
from shopweave.session import session_settings
from shopweave.specs import load_definition
from shopweave.streaming import queries as streaming
from tests.comparison import assert_matches_sql

SQL_REFERENCE_CASES = [
    (customer.customer_360_upsert, "merged_table"),
    (customer.customer_360_region_refresh, "refreshed_table"),
    (customer.curated_sorted_export, "numbered_curated_rows"),
    (customer.curated_run_diff, "curated_changes"),
    (customer.loyalty_tier_history, "tier_periods"),
    (customer.analytics_preview, "notable_preview"),
    (customer.web_transactions_stage, "flat_transactions"),
    (customer.sessions_flatten, "flat_sessions"),
    (customer.engagement_rollup_stage, "loyalty_state_rollup"),
    (customer.stitch_staged_sources, "stitched_rows"),
    (customer.customer_erasure, "stores_after_erasure"),
    (customer.customer_snapshot_backfill, "monthly_snapshots"),
    (customer.customer_documents_export, "paged_curated_rows"),
    (ingest.raw_landing_table, "landed_transactions"),
    (ingest.staging_schema_evolution, "transactions_with_new_fields"),
    (quality.retail_schema_preview, "retail_column_summary"),
    (retail.retail_transactions_load, "clean_lines"),
    (retail.retail_csv_to_table, "clean_lines_from_csv"),
    (retail.retail_extracts_concat, "combined_extracts"),
    (retail.retail_csv_export, "clean_lines"),
    (retail.retail_top_countries, "top_countries"),
    (retail.retail_top_spenders, "top_spenders"),
    (ingest.warehouse_bootstrap, "warehouse_inventory"),
    (ingest.web_payload_landing, "web_record_summaries"),
    (ingest.engagement_json_scan, "engagement_record_summaries"),
    (ingest.json_quarantine, "json_rejects"),
    (ingest.web_quarantine_salvage, "salvaged_records"),
    (ingest.json_schema_drift, "schema_drift"),
    (ingest.retail_csv_scan, "scanned_csv_lines"),
    (ingest.retail_csv_type_inference, "csv_column_types"),
    (quality.retail_row_reconciliation, "retail_reconciliation"),
    (quality.customer_360_stage_counts, "stage_counts"),
    (quality.source_schema_report, "field_profile"),
    (quality.source_record_validation, "rule_violations"),
    (quality.stitch_coverage, "customer_coverage"),
    (quality.duplicate_transaction_conflicts, "transaction_conflicts"),
    (quality.curated_column_profile, "column_profile"),
    (quality.delivery_lateness, "delivery_lateness"),
    (analytics.region_top_customers, "top_customers_of_region"),
    (analytics.customer_feature_table, "customer_features"),
    (analytics.revenue_dashboard_rollup, "revenue_rollup"),
    (analytics.loyalty_tier_summary, "tier_summary"),
    (analytics.engagement_score_deciles, "score_deciles"),
    (analytics.signup_cohort_retention, "cohort_retention"),
    (analytics.newsletter_audience, "audience"),
    (analytics.customer_identity_resolution, "unified_customers"),
    (analytics.engagement_score_trend, "score_trend"),
    (analytics.device_engagement_daily, "device_activity"),
    (analytics.checkout_funnel, "funnel"),
    (analytics.session_purchase_attribution, "attributed_purchases"),
    (analytics.retail_monthly_revenue, "monthly_revenue"),
    (analytics.retail_invoice_totals, "invoice_totals"),
    (analytics.retail_product_catalog, "product_catalog"),
    (analytics.retail_product_ranking, "product_ranking"),
    (analytics.retail_rfm_scores, "rfm_scores"),
    (analytics.retail_return_matching, "matched_returns"),
    (analytics.retail_basket_pairs, "bought_together"),
    (analytics.retail_frequent_itemsets, "bundle_candidates"),
    (streaming.stream_web_landing, "staged_payload_rows"),
    (streaming.stream_engagement_scores, "customer_engagement"),
    (streaming.stream_checkout_matching, "checkout_matches"),
    (streaming.stream_retail_load, "clean_lines_from_csv"),
    (streaming.stream_retail_hourly_revenue, "hourly_revenue"),
]


@pytest.mark.parametrize("query, name", SQL_REFERENCE_CASES)
def test_result_matches_reference_sql(spark, folder, query, name):
    assert_matches_sql(query(spark, folder), load_definition(name), folder)


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(customer.customer_360_build, "{{curated_rows}}", id="records"),
        pytest.param(
            customer.customer_360_from_json, "{{curated_rows_from_json}}", id="json"
        ),
        pytest.param(
            customer.curated_declared_insert, "{{declared_rows}}", id="declared"
        ),
    ],
)
def test_published_table_matches_reference_sql_with_single_load_timestamp(
    spark, folder, query, sql
):
    published_df = query(spark, folder)
    assert published_df.columns == CURATED_TABLE.names
    assert_matches_sql(published_df.drop("load_timestamp"), sql, folder)
    ((load_timestamp,),) = published_df.select("load_timestamp").distinct().collect()
    assert load_timestamp is not None


def test_partition_report_accounts_for_every_row(spark, folder):
    report_df = quality.retail_partition_report(spark, folder)
    assert_matches_sql(
        report_df.drop("file_count", "total_bytes"), "{{partition_rows}}", folder
    )


def test_streaming_output_matches_batch_reference_sql(spark, folder):
    result_df = streaming.stream_customer_360(spark, folder)
    assert_matches_sql(
        result_df.drop("load_timestamp"), load_definition("curated_rows"), folder
    )
    assert result_df.filter(F.isnull("load_timestamp")).isEmpty()


@pytest.mark.parametrize(
    "query, name",
    [
        (customer.customer_360_region_refresh, "refreshed_table"),
        (customer.sessions_flatten, "flat_sessions"),
        (ingest.json_quarantine, "json_rejects"),
        (quality.source_schema_report, "field_profile"),
        (analytics.session_purchase_attribution, "attributed_purchases"),
        (analytics.retail_monthly_revenue, "monthly_revenue"),
        (retail.read_clean_lines, "clean_lines"),
    ],
)
def test_results_are_independent_of_ansi_mode_and_time_zone(
    spark, awkward, query, name
):
    config_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with session_settings(spark, config_overrides):
        assert_matches_sql(query(spark, awkward), load_definition(name), awkward)
