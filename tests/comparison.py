"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopweave import specs


def data_dir(name: str) -> str:
    """Return the path of the named dataset directory under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, source_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Expand spec references in ``sql`` and run it on the source tables and given DataFrames."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        for name, df in dataframes.items():
            connection.register(name, _strip_timezones(df.toArrow()))
        return connection.sql(specs.expand_references(sql)).to_arrow_table()


def fetch_sql_row(sql: str, source_dir: str, **dataframes: DataFrame) -> dict:
    (row,) = run_sql(sql, source_dir, **dataframes).to_pylist()
    return row


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _strip_timezones(result_df.toArrow()), run_sql(sql, source_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list a directory's data files. Spark gives each file it writes a unique name."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return sorted(files_df.inputFiles())


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))
