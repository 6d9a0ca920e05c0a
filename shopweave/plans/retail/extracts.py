"""Combine retail extracts into one CSV dataset, or load them incrementally into a table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.dates import (
    format_month,
    month_index,
    parse_utc_timestamp,
    to_utc_date,
)
from shopweave.functions.money import sum_amounts, to_amount
from shopweave.operators.joins import anti_join
from shopweave.plans.retail.clean import (
    LINE_COLUMNS,
    cluster_by_country,
    distinct_valid_lines,
    line_key,
    select_source_columns,
    standardize_lines,
)
from shopweave.plans.retail.job import DEFAULT_DATABASE, DEFAULT_TABLE
from shopweave.schemas import RETAIL_HEADER
from shopweave.session import run_concurrently
from shopweave.sinks import catalog
from shopweave.sinks.files import (
    rebalance_by_partition,
    export_csv,
    concurrent_output_writers,
)
from shopweave.sinks.ledger import BatchLedger
from shopweave.sources.retail_csv import read_trusted_csv
from shopweave.storage import safe_file_name

_PARTITION_COLUMNS = ["country", "extract"]
_LOAD_METRICS_SCHEMA = pa.schema(
    {
        "extract_name": pa.string(),
        "rows_read": pa.int64(),
        "rows_added": pa.int64(),
        "amount_added": pa.float64(),
        "table_rows": pa.int64(),
    }
)

log = logging.getLogger(__name__)


def union_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the extracts, keeping duplicates and tagging each row with its ``extract_name``."""
    tagged_extracts = [
        select_source_columns(df).withColumn("extract_name", F.lit(name))
        for name, df in extracts.items()
    ]
    return reduce(DataFrame.union, tagged_extracts)


def count_rows_by_extract(extracts: DataFrame) -> dict[str, int]:
    """Return the row count of each extract, sorted by extract name."""
    return dict(sorted(extracts.groupBy("extract_name").count().collect()))


def combine_as_csv(extracts: DataFrame, output_dir: str) -> DataFrame:
    """Write all raw extracts as one CSV dataset and read it back."""
    export_df = select_source_columns(extracts).toDF(*RETAIL_HEADER)
    row_counts, _ = run_concurrently(
        extracts.sparkSession,
        lambda: count_rows_by_extract(extracts),
        lambda: export_csv(export_df, output_dir),
    )
    log.info("rows per extract: %s, in all: %d", row_counts, sum(row_counts.values()))
    return read_trusted_csv(extracts.sparkSession, output_dir, multiline=True)


class LoadMetrics(NamedTuple):
    """Metrics for a single extract load."""

    extract_name: str
    rows_read: int
    rows_added: int
    amount_added: float
    table_rows: int


@dataclass(frozen=True)
class ExtractLoader:
    """Appends overlapping extracts to a table partitioned by country, each line exactly once.

    Each country is subpartitioned by extract, and every row stores its ``line_key``. A load skips
    keys already written by other extracts and overwrites only its own partitions, so retrying an
    interrupted load replaces any partial output.

    Duplicate lines share the same date, so a load only checks the months in its extract. Files
    are sorted by ``month``, which lets Spark use Parquet statistics to skip the other months.
    """

    spark: SparkSession
    ledger_dir: str
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE

    @property
    def table_name(self) -> str:
        """The fully qualified table name, quoted for SQL."""
        return catalog.qualified(self.database, self.table)

    def load_all(self, extracts: DataFrame) -> DataFrame:
        """Load the extracts in ``extract_name`` order and return the metrics for each."""
        metrics = [
            self.load(name, extracts.filter(F.col("extract_name") == name))._asdict()
            for name in count_rows_by_extract(extracts)
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(metrics, _LOAD_METRICS_SCHEMA)
        )

    def load(self, name: str, raw: DataFrame) -> LoadMetrics:
        """Append an extract unless it is already in the ledger, and return its metrics."""
        ledger = BatchLedger(self.spark, self.ledger_dir)
        if recorded_metrics := ledger.entry(name):
            return LoadMetrics(**recorded_metrics)
        monthly_counts = _count_rows_by_month(raw)
        table = self.write(self.new_lines(name, raw, list(monthly_counts)))
        in_extract = F.col("extract") == safe_file_name(name)
        (rows_added, amount_added), other_row_count = run_concurrently(
            self.spark,
            table.filter(in_extract)
            .agg(F.count("*"), to_amount(sum_amounts("total_amount")))
            .first,
            table.filter(~in_extract).count,
        )
        rows_read = sum(monthly_counts.values())
        table_rows = other_row_count + rows_added
        metrics = LoadMetrics(name, rows_read, rows_added, amount_added, table_rows)
        ledger.record(name, metrics._asdict())
        log.info("loaded %s", metrics)
        return metrics

    def new_lines(
        self, name: str, raw: DataFrame, months: list[int] | None = None
    ) -> DataFrame:
        """Return the extract's cleaned lines, excluding those loaded by other extracts.

        The result is clustered by country. Only months that overlap another extract are
        anti-joined. Pass ``months``, covering all raw lines, to avoid the scan that computes them.
        """
        months = list(_count_rows_by_month(raw)) if months is None else months
        extract = F.lit(safe_file_name(name))
        deduped = distinct_valid_lines(raw)

        def to_table_schema(df: DataFrame) -> DataFrame:
            return standardize_lines(df.withColumn("line_key", line_key())).select(
                *LINE_COLUMNS,
                "line_key",
                _month_index("invoice_date"),
                extract.alias("extract"),
            )

        lines = to_table_schema(deduped)
        catalog.ensure_database(self.spark, self.database)
        catalog.declare_table(
            self.spark, self.table_name, lines.schema, _PARTITION_COLUMNS
        )
        existing = self.spark.table(self.table_name).filter(
            (F.col("extract") != extract) & F.col("month").isin(months)
        )
        if not (
            overlap := [
                month for (month,) in existing.select("month").distinct().collect()
            ]
        ):
            return cluster_by_country(lines)
        # Spark pushes this filter down to the scan, so each branch shuffles only its own lines.
        in_overlap = _month_prefilter(overlap)
        unmatched = anti_join(
            to_table_schema(deduped.filter(in_overlap)), existing, ["line_key"]
        )
        non_overlapping = cluster_by_country(
            to_table_schema(deduped.filter(~in_overlap))
        )
        return non_overlapping.union(rebalance_by_partition(unmatched, ["country"]))

    def write(self, new_lines: DataFrame) -> DataFrame:
        """Overwrite the extract's partitions and return the full table."""
        sorted_lines = new_lines.sortWithinPartitions(*_PARTITION_COLUMNS, "month")
        with concurrent_output_writers(self.spark):
            return catalog.replace_partitions(sorted_lines, self.table_name)

    def rows(self) -> DataFrame:
        """Read the table without its load metadata columns."""
        return self.spark.table(self.table_name).select(LINE_COLUMNS)


def _count_rows_by_month(raw: DataFrame) -> dict[int, int]:
    """Return the raw row count for each month index."""
    return dict(
        raw.groupBy(_month_index(parse_utc_timestamp("invoicedate"))).count().collect()
    )


def _month_prefilter(months: list[int]) -> Column:
    """Build a predicate that matches all source lines in ``months`` and is never null.

    Date strings start with the year and month, so parsing is only needed to find missing or
    invalid dates.
    """
    prefixes = [
        f"{(month - 1) // 12:04}-{(month - 1) % 12 + 1:02}" for month in months if month
    ]
    in_months = F.coalesce(format_month("invoicedate").isin(prefixes), F.lit(False))
    return (
        in_months | parse_utc_timestamp("invoicedate").isNull()
        if 0 in months
        else in_months
    )


def _month_index(timestamp: Column | str) -> Column:
    """Return the sequential month index of a timestamp, or 0 if it is null."""
    return F.zeroifnull(month_index(to_utc_date(timestamp))).alias("month")
