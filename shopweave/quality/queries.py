"""Entry points for running the data quality reports on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopweave.operators.profile import column_profile, field_profile
from shopweave.operators.sampling import stratified_sample
from shopweave.plans.customer.job import CustomerJob
from shopweave.plans.customer.queries import read_curated, read_sources
from shopweave.plans.customer.web import TRANSACTION_KEY
from shopweave.plans.retail.queries import publish_lines
from shopweave.quality import customers, validation
from shopweave.quality.lateness import lateness_distribution
from shopweave.quality.layout import partition_sizes
from shopweave.quality.retail import reconciliation_report, schema_preview
from shopweave.schemas import ENGAGEMENT_RECORD, WEB_RECORD
from shopweave.session import run_concurrently
from shopweave.sinks.catalog import list_tables
from shopweave.sources import tables
from shopweave.workspace import Workspace, checkpoint


def _union_by_source(web: DataFrame, engagement: DataFrame) -> DataFrame:
    return web.selectExpr("'web' AS source", "*").union(
        engagement.selectExpr("'engagement'", "*")
    )


def source_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and null frequency of every nested field in both customer sources."""
    web, engagement = read_sources(spark, data_dir)
    return _union_by_source(
        field_profile(web, WEB_RECORD), field_profile(engagement, ENGAGEMENT_RECORD)
    )


def source_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the records that the customer job would drop, merge or misinterpret."""
    web, engagement = read_sources(spark, data_dir)
    workspace = Workspace(spark, "quarantine")
    violations = run_concurrently(
        spark,
        lambda: validation.validate(web, validation.WEB_RULES, workspace.path("web")),
        lambda: validation.validate(
            engagement, validation.ENGAGEMENT_RULES, workspace.path("engagement")
        ),
    )
    return _union_by_source(*violations)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from event date to first delivery for transactions and sessions."""
    return lateness_distribution(*read_sources(spark, data_dir))


def stitch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers match in the source join, lack engagement data or are dropped."""
    return customers.source_coverage(*read_sources(spark, data_dir))


def duplicate_transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions and whether their values conflict."""
    return customers.transaction_conflicts(tables.web_customers(spark, data_dir))


def customer_360_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer job and count the rows and customers at each stage."""
    web, engagement = read_sources(spark, data_dir)
    workspace = Workspace(spark, "customers")
    job = CustomerJob(spark, workspace.path("staging"), workspace.database)
    transactions, rollup = job.stage_sources(web, engagement)
    curated = job.stage_curated(transactions, rollup)
    published = job.publish(curated)
    if job.table not in list_tables(spark, job.database):
        raise RuntimeError(f"the catalog does not list {job.table_name}")
    return customers.stage_counts(
        {
            "web_raw": customers.rows_per_customer(web),
            "engagement_raw": customers.rows_per_customer(engagement),
            "web_flat": customers.rows_per_customer(transactions),
            "engagement_rollup": customers.rows_per_customer(rollup),
            "stitched": customers.joined_rows_per_customer(transactions, rollup),
            "curated": customers.rows_per_customer(curated),
            "table": customers.rows_per_customer(published),
        }
    )


def curated_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and numeric range for every curated column, per region."""
    curated = read_curated(spark, data_dir)
    return column_profile(
        curated, ["region"], curated.drop("region", "load_timestamp").columns
    )


def curated_preview_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible stratified sample of the curated rows that covers every region."""
    preview_columns = [
        "region",
        "txn_amount",
        "loyalty_tier",
        "engagement_score",
        "is_high_value",
    ]
    curated = checkpoint(
        read_curated(spark, data_dir).select(*TRANSACTION_KEY, *preview_columns)
    )
    return stratified_sample(
        curated, "region", TRANSACTION_KEY, one_in, seed, "region_rows"
    )


def retail_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retail rows dropped by each cleaning rule and those kept with missing values."""
    return reconciliation_report(tables.retail_extracts(spark, data_dir))


def retail_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retail table and report rows, files and bytes per country partition."""
    return partition_sizes(spark.table(publish_lines(spark, data_dir)), ["country"])


def retail_schema_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile type, nulls, distinct values and range for each raw and cleaned retail column."""
    raw = tables.retail_extracts(spark, data_dir)
    return schema_preview(raw, Workspace(spark, "preview").folder)
