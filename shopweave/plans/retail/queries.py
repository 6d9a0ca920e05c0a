"""Entry points for running the retail jobs on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopweave.plans.retail.clean import clean_lines
from shopweave.plans.retail.extracts import combine_as_csv
from shopweave.plans.retail.job import DEFAULT_TABLE, RetailJob
from shopweave.plans.retail.reports import top_countries, top_spenders
from shopweave.sinks.catalog import replace_table
from shopweave.sinks.files import export_csv, read_csv_export
from shopweave.sources import tables
from shopweave.sources.text_files import unpack_archive
from shopweave.workspace import Workspace


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all extracts without writing any output."""
    return clean_lines(tables.retail_extracts(spark, data_dir))


def publish_lines(spark: SparkSession, data_dir: str) -> str:
    """Publish the cleaned lines, skipping export and staging, and return the table name."""
    table_name = Workspace(spark, "retail").table(DEFAULT_TABLE)
    replace_table(read_clean_lines(spark, data_dir), table_name, ["country"])
    return table_name


def _build_job(workspace: Workspace) -> RetailJob:
    return RetailJob(
        workspace.spark,
        workspace.path("export"),
        workspace.path("staging"),
        workspace.database,
    )


def retail_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full retail job on the extracts and return the published table."""
    return (
        _build_job(Workspace(spark, "retail"))
        .run(tables.retail_extracts(spark, data_dir))
        .rows
    )


def retail_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full retail job on the source CSV files and return the published table."""
    workspace = Workspace(spark, "retail")
    source_dir = unpack_archive(
        tables.retail_csv_lines(spark, data_dir), workspace.path("source")
    )
    return _build_job(workspace).run_from_csv(source_dir).rows


def retail_extracts_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the extracts into one CSV dataset and read it back."""
    output_dir = Workspace(spark, "retail").path("combined")
    return combine_as_csv(tables.retail_extracts(spark, data_dir), output_dir)


def retail_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned lines as CSV and read them back as a downstream consumer would."""
    lines = read_clean_lines(spark, data_dir)
    export_dir = Workspace(spark, "retail").path("export")
    export_csv(lines, export_dir)
    return read_csv_export(spark, export_dir, lines.schema, multiline=True)


def retail_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retail table and return the top ten countries by line count."""
    return top_countries(spark.table(publish_lines(spark, data_dir)))


def retail_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retail table and return the top ten known customers by net spending."""
    return top_spenders(spark.table(publish_lines(spark, data_dir)))
