"""Check physical plans for performance regressions that run times on small data would not reveal."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shopweave.analytics import queries as analytics
from shopweave.plans.customer.curate import curated_rows
from shopweave.plans.customer.engagement import explode_sessions
from shopweave.plans.customer.queries import read_curated, read_sources
from shopweave.plans.ingest.json_feeds import parse_engagement_lines
from shopweave.plans.retail.clean import clean_lines
from shopweave.plans.retail.queries import read_clean_lines
from shopweave.plans.retail.reports import top_spenders
from shopweave.session import session_settings
from shopweave.sources import tables
from shopweave.sources.json_records import accepted_records
from shopweave.sources.retail_csv import parse_lines, well_formed_lines
from tests.comparison import data_dir


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scan_schemas(df):
    return re.findall(r"ReadSchema: (\S+)", get_physical_plan(df))


def test_deduplication_prunes_duplicates_before_shuffle(spark):
    plan = get_physical_plan(read_curated(spark, data_dir("sf0.001")))
    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_curation_prunes_unused_columns(spark):
    scan_schemas = " ".join(get_scan_schemas(read_curated(spark, data_dir("sf0.001"))))
    assert "email" in scan_schemas
    assert not re.search("phone|zip|channels|device", scan_schemas)


def test_explode_sessions_prunes_unused_nested_fields(spark):
    _, logs_df = read_sources(spark, data_dir("sf0.001"))
    assert get_scan_schemas(explode_sessions(logs_df, "session_id", "device_os")) == [
        "struct<sessions:array<struct<session_id:string,device:struct<os:string>>>>"
    ]


def test_curation_uses_skew_join_for_hot_customer_key(spark):
    web_df, logs_df = read_sources(spark, data_dir("sf0.1"))
    skewed_key = F.when(F.col("record_id") % 3 == 0, "hot").otherwise(
        F.col("customer_id")
    )
    skew_join_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_join_config):
        curated_df = curated_rows(web_df.withColumn("customer_id", skewed_key), logs_df)
        curated_df.collect()
    assert "skew=true" in get_physical_plan(curated_df)


def test_regional_report_uses_partition_pruning(spark):
    plan = get_physical_plan(analytics.region_top_customers(spark, data_dir("sf0.001")))
    assert re.search(r"PartitionFilters: \[[^\]]*region#\d+ = EAST", plan)


def test_top_spenders_pushes_down_filters_and_avoids_global_sort(spark):
    plan = get_physical_plan(top_spenders(read_clean_lines(spark, data_dir("sf0.001"))))
    assert "GreaterThanOrEqual(price,0.0)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_filters_on_parsed_fields_do_not_reparse_input(spark):
    parsed_csv_df = parse_lines(tables.retail_csv_lines(spark, data_dir("sf0.001")))
    assert (
        get_physical_plan(clean_lines(well_formed_lines(parsed_csv_df))).count(
            "from_csv("
        )
        == 1
    )
    parsed_json_df = parse_engagement_lines(
        tables.engagement_lines(spark, data_dir("sf0.001"))
    )
    filtered_df = accepted_records(parsed_json_df).filter("customer_id IS NOT NULL")
    assert get_physical_plan(filtered_df).count('"seal"') == 1
