"""Customer warehouse setup: the raw JSON tables and the curated table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shopweave.plans.customer.publish import DEFAULT_DATABASE, DEFAULT_TABLE
from shopweave.schemas import CURATED_TABLE, ENGAGEMENT_RECORD, WEB_RECORD
from shopweave.sinks import catalog

# Table names that analysts use to query the raw feeds.
RAW_WEB_TABLE = "raw_webapi_transactions"
RAW_ENGAGEMENT_TABLE = "raw_hdfs_engagement"


def set_up_warehouse(
    spark: SparkSession,
    web_dir: str,
    engagement_dir: str,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Create the database and its three tables if missing, without copying or modifying files."""
    catalog.ensure_database(spark, database)
    for name, schema, location in (
        (RAW_WEB_TABLE, WEB_RECORD, web_dir),
        (RAW_ENGAGEMENT_TABLE, ENGAGEMENT_RECORD, engagement_dir),
    ):
        catalog.declare_json_table(
            spark, catalog.qualified(database, name), schema, location
        )
    curated_table = catalog.qualified(database, DEFAULT_TABLE)
    catalog.declare_table(spark, curated_table, CURATED_TABLE, ["region"])


def raw_transactions(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Refresh the raw web table and flatten it to one row per transaction.

    A record with no transactions is kept as a single row.
    """
    table = catalog.qualified(database, RAW_WEB_TABLE)
    spark.catalog.refreshTable(table)
    exploded = spark.table(table).selectExpr(
        "*", "posexplode_outer(transactions) AS (place, txn)"
    )
    txn_fields = ("amount", "currency", "category", "status", "timestamp")
    return exploded.selectExpr(
        *("customer_id", "name", "region", "signup_date"),
        *(
            "contact.email",
            "contact.phone",
            "contact.address.*",
            "preferences.newsletter",
        ),
        "array_size(preferences.channels) AS channel_count",
        "place + 1 AS txn_no",
        "txn.txn_id",
        *(f"txn.{name} AS txn_{name}" for name in txn_fields),
    )


def table_inventory(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return storage metadata and counts for each table in the database."""
    names = catalog.list_tables(spark, database)
    return reduce(
        DataFrame.union, (_inventory_row(spark, database, name) for name in names)
    )


def _inventory_row(spark: SparkSession, database: str, name: str) -> DataFrame:
    table = catalog.qualified(database, name)
    metadata = catalog.describe_table(spark, table)
    df = spark.table(table)
    customer_id = F.col("customer_id") if "customer_id" in df.columns else F.lit(None)
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    element_count = sum(
        (F.zeroifnull(F.array_size(column)) for column in array_columns), F.lit(0)
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.lit(metadata["is_external"]).alias("is_external"),
        F.lit(metadata["file_format"]).alias("file_format"),
        F.lit(metadata["partition_column"]).cast("string").alias("partition_column"),
        F.lit(metadata["column_count"]).alias("column_count"),
        F.count("*").alias("row_count"),
        F.count_distinct(customer_id).alias("customer_count"),
        F.zeroifnull(F.sum(element_count)).alias("element_count"),
    )
