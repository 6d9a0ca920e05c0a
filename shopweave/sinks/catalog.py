"""Manage databases and Parquet tables in the Spark catalog, with or without a Hive metastore."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave import storage
from shopweave.schemas import SchemaMismatch, require_columns
from shopweave.session import session_settings
from shopweave.sinks.files import rebalance_by_partition

_OVERWRITE_LOCK = threading.Lock()

log = logging.getLogger(__name__)


def qualified(*names: str) -> str:
    """Build a qualified SQL identifier with each part quoted in backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _sql_literal(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "NULL" if value is None else f"'{escaped}'"


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f"LOCATION {_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified(database)} {location_clause}")


def declare_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty managed Parquet table if it does not exist."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(qualified, partition_by))})"
        if partition_by
        else ""
    )
    columns = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {partition_clause}"
    )


def declare_json_table(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> None:
    """Create an external table over a JSON Lines directory if the table does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) "
        f"USING json LOCATION {_sql_literal(location)}"
    )


def replace_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = (), cluster: bool = True
) -> DataFrame:
    """Replace a table's definition and data, and return the new table.

    The rows are written to a staging table, which is renamed to the target once complete. A failed
    or killed write therefore leaves the old table intact, and the next call recovers from a
    failure between the two renames. With ``cluster=False`` there is no shuffle, and every task
    writes a file to each partition.
    """
    spark = rows.sparkSession
    database, name = _split_table_name(spark, table)
    names = [name, f"{name}__incoming", f"{name}__outgoing"]
    table, staging_table, backup_table = (
        qualified(database, table_name) for table_name in names
    )
    existing_tables = {
        qualified(database, table_name) for table_name in list_tables(spark, database)
    }
    database_uri = spark.catalog.getDatabase(qualified(database)).locationUri
    for table_name in names:
        if qualified(database, table_name) not in existing_tables:
            _move_orphaned_files(spark, f"{database_uri}/{table_name}")
    if backup_table in existing_tables and table not in existing_tables:
        _rename_table(spark, backup_table, table)
        existing_tables ^= {backup_table, table}
    for stale_table in existing_tables & {staging_table, backup_table}:
        spark.sql(f"DROP TABLE {stale_table}")

    # Create the table first so the catalog manages any files left by an incomplete write.
    declare_table(spark, staging_table, rows.schema, partition_by)
    append_rows(
        rebalance_by_partition(rows, partition_by if cluster else ()), staging_table
    )

    if table in existing_tables:
        _rename_table(spark, table, backup_table)
    _rename_table(spark, staging_table, table)
    spark.sql(f"DROP TABLE IF EXISTS {backup_table}")
    return spark.table(table)


def _rename_table(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {name}")
    if partition_columns(spark, name):
        # The in-memory catalog moves all files but can leave partition locations stale.
        with session_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def _split_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    """Return the database and table name, unquoted and lowercased to match the catalog."""
    *database, name = table.replace("`", "").lower().split(".")
    return database[-1] if database else spark.catalog.currentDatabase(), name


def _move_orphaned_files(spark: SparkSession, table_dir: str) -> None:
    """Move any files at an unregistered table's location to a sibling backup directory."""
    if storage.exists(spark, table_dir):
        backup_dir = f"{table_dir}__unlisted_{uuid.uuid4().hex[:8]}"
        storage.move(spark, table_dir, backup_dir)
        log.warning(
            "files that belong to no table lay in %s and are now in %s",
            table_dir,
            backup_dir,
        )


def replace_contents(
    rows: DataFrame, table: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite all rows of a table, preserving its definition. Columns are matched by name."""
    return _overwrite(rebalance_by_partition(rows, cluster_by), table, "static")


def replace_partitions(
    rows: DataFrame, table: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    return _overwrite(rebalance_by_partition(rows, cluster_by), table, "dynamic")


def replace_where(
    rows: DataFrame,
    table: str,
    partition_filter: Column,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite all partitions matching ``partition_filter`` with ``rows``.

    Every write generates new file names, so a file that remains afterwards belongs to a partition
    that received no rows and must be truncated. These stale files are found by comparing file
    listings, and no other files are read.
    """
    spark = rows.sparkSession

    def list_file_names() -> set[str]:
        paths = spark.table(table).filter(partition_filter).inputFiles()
        return {path.rpartition("/")[2] for path in paths}

    previous_files = list_file_names()
    replace_partitions(rows, table, cluster_by)
    if stale_files := previous_files and previous_files & list_file_names():
        stale_df = spark.table(table).filter(
            partition_filter & F.col("_metadata.file_name").isin(stale_files)
        )
        for stale_partition in (
            stale_df.select(partition_columns(spark, table)).distinct().collect()
        ):
            truncate_partition(spark, table, stale_partition.asDict())
    return spark.table(table)


def append_rows(rows: DataFrame, table: str) -> DataFrame:
    """Append rows to a table, matching columns by name, and return the full table."""
    spark = rows.sparkSession
    table_columns = spark.table(table).columns
    require_columns(rows, table_columns, table, exact=True)
    rows.select(*map(qualified, table_columns)).write.insertInto(table)
    return spark.table(table)


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Add missing columns to a table's schema without rewriting its files.

    If a column exists with a different type, raise ``SchemaMismatch`` and add nothing.
    """
    column_types = {
        field.name.lower(): field.dataType for field in spark.table(table).schema
    }
    for field in columns:
        if (
            existing_type := column_types.get(field.name.lower(), field.dataType)
        ) != field.dataType:
            raise SchemaMismatch(
                f"column {field.name} of {table} is {existing_type.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if missing := [
        field for field in columns if field.name.lower() not in column_types
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(missing).toDDL()})")


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Set the partition overwrite mode on the session, since inserts ignore the writer option.

    A lock serializes overwrites, since another thread changing the mode could wipe a whole table.
    """
    with _OVERWRITE_LOCK, session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": mode}
    ):
        yield


def _overwrite(rows: DataFrame, table: str, mode: str) -> DataFrame:
    spark = rows.sparkSession
    table_columns = spark.table(table).columns
    require_columns(rows, table_columns, table, exact=True)
    with _overwrite_mode(spark, mode):
        rows.select(table_columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def truncate_partition(
    spark: SparkSession, table: str, values: Mapping[str, object]
) -> None:
    """Remove all rows from one partition, which :func:`replace_partitions` cannot do."""
    partition_spec = ", ".join(
        f"{qualified(name)} = {_sql_literal(values[name])}" for name in values
    )
    nulls = ", ".join(
        "NULL" for name in spark.table(table).columns if name not in values
    )
    with _overwrite_mode(spark, "static"):
        spark.sql(
            f"INSERT OVERWRITE {table} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )


def _get_table_metadata(spark: SparkSession, table: str) -> dict[str, Any]:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the names of a table's partition columns."""
    return _get_table_metadata(spark, table).get("partition_columns", [])


def describe_table(
    spark: SparkSession, table: str
) -> dict[str, str | int | bool | None]:
    """Summarize a table's storage and schema from its catalog metadata."""
    metadata = _get_table_metadata(spark, table)
    return {
        "is_external": metadata["type"] == "EXTERNAL",
        "file_format": metadata["provider"].lower(),
        "partition_column": ",".join(metadata.get("partition_columns", [])) or None,
        "column_count": len(metadata["columns"]),
    }


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {qualified(database)}").filter(
        "NOT isTemporary"
    )
    return sorted(row["tableName"] for row in tables_df.collect())
