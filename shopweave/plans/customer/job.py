"""The customer job: stage both sources, curate, and publish the table partitioned by region."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopweave.functions.dates import run_stamp
from shopweave.functions.scoring import HIGH_VALUE_AMOUNT
from shopweave.plans.customer.curate import validate_source_schemas, curate
from shopweave.plans.customer.engagement import loyalty_state_rollup
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.customer.publish import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    replace_by_region,
)
from shopweave.plans.customer.web import WEB_DELIVERY_ORDER, versioned_transactions
from shopweave.plans.ingest.json_feeds import (
    JSON_DELIVERY_ORDER,
    ingest_engagement,
    ingest_web,
    land_web,
)
from shopweave.session import run_concurrently
from shopweave.sinks import catalog
from shopweave.sinks.buckets import DEFAULT_BUCKETS
from shopweave.sinks.files import stage
from shopweave.storage import read_json_metadata, write_json_metadata

_SOURCE_STAGES = ("transactions", "engagement")
_COMPLETION_MARKER = "_complete.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CustomerJob:
    """A single run of the customer job. Each stage reads the previous stage's output files.

    A completed stage writes a marker with the run time to its output directory, and overwriting the
    directory removes the marker. With ``resume``, stages whose marker matches this run's time are
    reused and the rest are recomputed; otherwise every output is overwritten. The table is only
    published from a completed curated stage.

    If ``state_dir`` is set, the run also seeds the state that :class:`CustomerMerge` needs for
    incremental loads.
    """

    spark: SparkSession
    staging_dir: str
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE
    run_time: datetime = field(default_factory=run_stamp)
    resume: bool = False
    high_value_amount: float = HIGH_VALUE_AMOUNT
    state_dir: str | None = None
    buckets: int = DEFAULT_BUCKETS

    @property
    def table_name(self) -> str:
        """The fully qualified table name, quoted for SQL."""
        return catalog.qualified(self.database, self.table)

    def run(
        self,
        web: DataFrame,
        logs: DataFrame,
        delivery_order: Sequence[str] = WEB_DELIVERY_ORDER,
    ) -> DataFrame:
        """Build the table from nested records and return its rows.

        Transactions are deduplicated, keeping the latest by the ``delivery_order`` columns.
        """
        return self._finish(*self.stage_sources(web, logs, delivery_order))

    def run_from_json(
        self,
        landing_dir: str,
        engagement_dir: str,
        payloads: DataFrame | None = None,
        whole_files: bool = False,
    ) -> DataFrame:
        """Build the table from raw JSON and return its rows.

        If given, ``payloads`` are written to ``landing_dir`` first; otherwise that path must
        already contain the JSON. Malformed records go to ``quarantine`` in the staging directory.
        """
        if all(map(self._can_reuse, _SOURCE_STAGES)):
            staged = [
                self.spark.read.parquet(self.folder(name)) for name in _SOURCE_STAGES
            ]
            return self._finish(*staged)
        if payloads is None:
            read_web = partial(
                ingest_web, self.spark, landing_dir, self.staging_dir, whole_files
            )
        else:
            read_web = partial(land_web, payloads, landing_dir, self.staging_dir)
        quarantine_dir = self.folder("quarantine/engagement")
        web, logs = run_concurrently(
            self.spark,
            read_web,
            lambda: ingest_engagement(self.spark, engagement_dir, quarantine_dir),
        )
        return self.run(web, logs, JSON_DELIVERY_ORDER)

    def stage_sources(
        self,
        web: DataFrame,
        logs: DataFrame,
        delivery_order: Sequence[str] = WEB_DELIVERY_ORDER,
    ) -> list[DataFrame]:
        """Validate both source schemas, then stage the flattened transactions and the rollup."""
        validate_source_schemas(web, logs, delivery_order)
        return run_concurrently(
            self.spark,
            lambda: self._stage(
                "transactions", versioned_transactions(web, delivery_order)
            ),
            lambda: self._stage("engagement", loyalty_state_rollup(logs)),
        )

    def stage_curated(self, transactions: DataFrame, rollup: DataFrame) -> DataFrame:
        """Join, cleanse and score the staged sources, then stage the result."""
        curated = curate(transactions, rollup, self.run_time, self.high_value_amount)
        return self._stage("curated", curated)

    def publish(self, curated: DataFrame) -> DataFrame:
        """Replace the table, creating its database if needed, and return its rows."""
        catalog.ensure_database(self.spark, self.database)
        published = replace_by_region(curated, self.table_name)
        log.info("published %s", self.table_name)
        return published

    def folder(self, stage_name: str) -> str:
        """Return the output directory of the given stage."""
        return f"{self.staging_dir}/{stage_name}"

    def _finish(self, transactions: DataFrame, rollup: DataFrame) -> DataFrame:
        curated = self.stage_curated(transactions, rollup)
        if self.state_dir is None:
            return self.publish(curated)
        merge_args = self.database, self.table, self.buckets, self.high_value_amount
        customer_merge = CustomerMerge(self.spark, self.state_dir, *merge_args)
        return customer_merge.seed(transactions, rollup, curated)

    @property
    def _this_run(self) -> dict[str, str]:
        return {"run_time": run_stamp(self.run_time).isoformat()}

    def _can_reuse(self, stage_name: str) -> bool:
        marker_path = f"{self.folder(stage_name)}/{_COMPLETION_MARKER}"
        return (
            self.resume
            and read_json_metadata(self.spark, marker_path) == self._this_run
        )

    def _stage(self, stage_name: str, df: DataFrame) -> DataFrame:
        stage_dir = self.folder(stage_name)
        if self._can_reuse(stage_name):
            log.info(
                "reusing stage %s of the run of %s",
                stage_name,
                self._this_run["run_time"],
            )
            return self.spark.read.schema(df.schema).parquet(stage_dir)
        staged = stage(df, stage_dir)
        write_json_metadata(
            self.spark, f"{stage_dir}/{_COMPLETION_MARKER}", self._this_run
        )
        log.info(
            "completed stage %s of the run of %s",
            stage_name,
            self._this_run["run_time"],
        )
        return staged
