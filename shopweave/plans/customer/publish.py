"""Publish curated rows by table replacement, overwrite, region refresh or sorted export.

There are only a few regions, so output files are still large when each task writes one per region.
Clustering by region first would shuffle the whole table unnecessarily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.operators.ordered import with_row_number
from shopweave.plans.customer.web import TRANSACTION_KEY
from shopweave.schemas import CURATED_TABLE, require_columns
from shopweave.sinks import catalog
from shopweave.sinks.files import quarantine_rows, stage

DEFAULT_DATABASE = "analytics"
DEFAULT_TABLE = "customer_360_curated"


def replace_by_region(curated: DataFrame, table: str) -> DataFrame:
    """Replace the table with one partitioned by region, and return its rows."""
    return catalog.replace_table(curated, table, ["region"], cluster=False)


def cast_loyalty_points(table_schema: StructType) -> Column:
    """Cast ``loyalty_points`` to its type in ``table_schema``, returning null on overflow."""
    return F.col("loyalty_points").try_cast(table_schema["loyalty_points"].dataType)


def overwrite_declared_table(
    curated: DataFrame, table: str, report_dir: str
) -> DataFrame:
    """Overwrite the table using its declared schema, creating it if needed, and return its rows.

    Loyalty points that overflow the declared type become null instead of wrapping around or failing
    the load. The affected customers and their points are written to ``report_dir``.
    """
    spark = curated.sparkSession
    catalog.declare_table(spark, table, CURATED_TABLE, ["region"])
    table_schema = spark.table(table).schema
    require_columns(curated, table_schema.names, table, exact=True)

    points = F.col("loyalty_points")
    cast_points = cast_loyalty_points(table_schema)
    overflow_rows = curated.filter(points.isNotNull() & cast_points.isNull()).select(
        "customer_id", points
    )
    quarantine_rows(
        overflow_rows.distinct(),
        report_dir,
        "customers whose loyalty points do not fit",
    )
    return catalog.replace_contents(
        curated.withColumn("loyalty_points", cast_points), table
    )


def refresh_regions(
    curated: DataFrame, table: str, regions: Sequence[str]
) -> DataFrame:
    """Overwrite the given region partitions that have rows in ``curated``; return the full table."""
    region_rows = curated.filter(F.col("region").isin(list(regions)))
    return catalog.replace_partitions(region_rows, table)


def export_sorted(curated: DataFrame, output_dir: str) -> DataFrame:
    """Write numbered rows in key order, as sorted files with non-overlapping key ranges."""
    return stage(
        with_row_number(curated.drop("load_timestamp"), TRANSACTION_KEY, "row_no"),
        output_dir,
    )
