"""Retail job: clean invoice lines and write them to staging, a CSV export and the table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shopweave.plans.retail.clean import cluster_by_country, clean_lines
from shopweave.plans.retail.reports import top_countries, top_spenders
from shopweave.session import run_concurrently
from shopweave.sinks import catalog
from shopweave.sinks.files import (
    export_csv,
    quarantine_rows,
    stage,
    concurrent_output_writers,
)
from shopweave.sources import retail_csv
from shopweave.sources.csv_headers import read_by_header, find_reordered_headers
from shopweave.sources.text_files import read_lines

DEFAULT_DATABASE = "retail"
DEFAULT_TABLE = "transactions"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetailJobResult:
    """The published rows, row counts and reports from a job run."""

    rows: DataFrame
    rows_read: int
    rows_clean: int
    table_rows: int
    top_countries: list[Row]
    top_spenders: list[Row]


@dataclass(frozen=True)
class RetailJob:
    """Full-refresh retail job that overwrites all of its outputs on each run.

    The source is parsed and deduplicated once, then staged. The export, table and counts are
    derived from the staged files. Set ``single_file`` to export a single CSV file.
    """

    spark: SparkSession
    export_dir: str
    staging_dir: str
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE
    single_file: bool = False

    def run(self, raw: DataFrame) -> RetailJobResult:
        """Run the job on a DataFrame with the eight source columns."""
        observation = Observation()
        lines = cluster_by_country(clean_lines(raw)).observe(
            observation, F.count("*").alias("rows")
        )
        staged, rows_read = run_concurrently(
            self.spark, lambda: stage(lines, f"{self.staging_dir}/lines"), raw.count
        )
        rows_clean = observation.get["rows"]
        published, _ = run_concurrently(
            self.spark,
            lambda: self._publish(staged),
            lambda: export_csv(staged, self.export_dir, self.single_file),
        )
        table_rows, countries, spenders = run_concurrently(
            self.spark,
            published.count,
            top_countries(published).collect,
            top_spenders(published).collect,
        )
        log.info(
            "rows read: %d, clean: %d, in the table: %d",
            rows_read,
            rows_clean,
            table_rows,
        )
        log.info("top countries by lines: %s", dict(countries))
        log.info("top spenders: %s", dict(spenders))
        return RetailJobResult(
            published, rows_read, rows_clean, table_rows, countries, spenders
        )

    def run_from_csv(
        self, source_path: str, by_header: bool = False
    ) -> RetailJobResult:
        """Load CSV files with one record per line; malformed lines go to ``quarantine`` in staging.

        Columns are mapped by position, or by name if ``by_header`` is set. In both modes, files
        with reordered headers are listed in ``other_headers`` in staging.
        """
        report_dir = f"{self.staging_dir}/other_headers"
        if by_header:
            lines = read_by_header(self.spark, source_path, report_dir)
        else:
            lines = retail_csv.parse_lines(read_lines(self.spark, source_path))
        parsed = stage(lines, f"{self.staging_dir}/parsed")

        def quarantine_malformed_lines() -> None:
            malformed = retail_csv.malformed_lines(parsed)
            quarantine_rows(malformed, f"{self.staging_dir}/quarantine", "broken lines")
            if not by_header:
                description = (
                    "files were read by position though their header has another order"
                )
                quarantine_rows(
                    find_reordered_headers(malformed), report_dir, description
                )

        load = partial(self.run, retail_csv.well_formed_lines(parsed))
        return run_concurrently(self.spark, load, quarantine_malformed_lines)[0]

    def _publish(self, staged: DataFrame) -> DataFrame:
        catalog.ensure_database(self.spark, self.database)
        table_name = catalog.qualified(self.database, self.table)
        # The staged files are already clustered by country.
        with concurrent_output_writers(self.spark):
            return catalog.replace_table(staged, table_name, ["country"], cluster=False)
