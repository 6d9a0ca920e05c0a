"""Incremental upserts into the curated table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.scoring import HIGH_VALUE_AMOUNT
from shopweave.functions.text import normalize_id
from shopweave.operators.joins import lookup_join, left_join
from shopweave.operators.ranking import keep_latest
from shopweave.operators.sizing import CoPartitioner, combine_by_range
from shopweave.plans.customer.curate import (
    validate_source_schemas,
    finalize_curated_rows,
)
from shopweave.plans.customer.engagement import (
    customer_engagement,
    record_totals,
    roll_up,
)
from shopweave.plans.customer.publish import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    cast_loyalty_points,
)
from shopweave.plans.customer.web import (
    TRANSACTION_KEY,
    versioned_transactions,
    with_defaults,
)
from shopweave.schemas import CURATED_ROW
from shopweave.session import run_concurrently, session_settings
from shopweave.sinks import catalog
from shopweave.sinks.buckets import DEFAULT_BUCKETS, BucketedState, StateTransform
from shopweave.sinks.files import concurrent_output_writers
from shopweave.storage import read_json_metadata, write_json_metadata

_CONTENT_KEY = [*TRANSACTION_KEY, "content"]
_LOAD_TIMESTAMP_COLUMNS = [*_CONTENT_KEY, "load_timestamp"]
_LAYOUT_COLUMNS = ["bucket", *TRANSACTION_KEY]
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_PARTITION_COLUMNS = ["region", "bucket"]
_VERSION_TYPE = "struct<pulled_at:timestamp_ntz,record_id:bigint,position:int>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CustomerMerge:
    """Upserts batches of new records into the curated table without rereading earlier sources.

    The table alone is insufficient: it stores neither transaction versions nor the engagement of
    customers who have no transactions yet. ``state_dir`` therefore holds the latest version of each
    transaction, one rollup per customer and each row's load timestamp, which is preserved while the
    row is unchanged. Customers are hashed into ``buckets``, both in the state and within each
    region of the table. A merge reads and writes only the buckets its batch affects, once each.

    Batches may arrive in any order. An interrupted batch must be retried with the same id, and an
    already committed batch is skipped. A table that was populated without this state is rejected.
    """

    spark: SparkSession
    state_dir: str
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE
    buckets: int = DEFAULT_BUCKETS
    high_value_amount: float = HIGH_VALUE_AMOUNT

    def merge(
        self,
        batch_id: str,
        web: DataFrame,
        logs: DataFrame,
        run_time: datetime | None = None,
    ) -> None:
        """Merge a batch of nested web and engagement records."""
        state = self._open()
        if state.holds(batch_id):
            log.info("batch %s is already merged", batch_id)
            return
        validate_source_schemas(web, logs)
        web, logs = (df.filter("customer_id IS NOT NULL") for df in (web, logs))
        buckets = state.buckets_of(
            web.select("customer_id").union(logs.select("customer_id"))
        )
        state_dfs = run_concurrently(
            self.spark,
            lambda: _merge_transactions(state, versioned_transactions(web), buckets),
            lambda: state.extend(
                "engagement", roll_up(record_totals(logs)), buckets, roll_up
            ),
        )
        with self._rewriting(buckets):
            self._republish(state, buckets, state_dfs, run_time)
            state.commit(buckets, batch_id)
        log.info(
            "merged batch %s into %d buckets of %s", batch_id, len(buckets), self._name
        )

    def seed(
        self, transaction_versions: DataFrame, rollup: DataFrame, curated: DataFrame
    ) -> DataFrame:
        """Overwrite the table and state with a full run's staged output, and return the table.

        Transactions without a record id are treated as older than any merged version.
        """
        state = self._state()
        transactions = _newest(transaction_versions.filter("customer_id IS NOT NULL"))
        if dict(transactions.dtypes)["version"] != _VERSION_TYPE:
            transactions = transactions.withColumn(
                "version", F.lit(None).cast(_VERSION_TYPE)
            )
        engagement = roll_up(rollup.filter("customer_id IS NOT NULL"))
        bucketed = curated.withColumn("bucket", state.bucket)
        run_concurrently(
            self.spark,
            lambda: state.write("transactions", transactions, state.all_buckets),
            lambda: state.write("engagement", engagement, state.all_buckets),
            lambda: state.write(
                "stamps",
                _with_content_hash(curated).select(_LOAD_TIMESTAMP_COLUMNS),
                state.all_buckets,
            ),
        )
        catalog.ensure_database(self.spark, self.database)
        with self._rewriting(state.all_buckets):
            catalog.replace_table(bucketed, self._name, _PARTITION_COLUMNS)
            state.commit(state.all_buckets)
        return self.rows()

    def erase(self, customers: DataFrame, row_filter: StateTransform) -> None:
        """Apply ``row_filter`` to these customers' buckets in both the state and the table.

        The table is filtered directly unless an interrupted write may have left those buckets
        inconsistent, in which case they are rebuilt from the state.
        """
        state = self._open()
        buckets = state.buckets_of(customers)
        is_consistent = self._whole_buckets().issuperset(buckets)
        with self._rewriting(buckets):
            state.purge(buckets, row_filter)
            if is_consistent or "transactions" not in state:
                self._publish(row_filter(self._published(buckets)), buckets)
            else:
                state_dfs = [
                    state.read(name, buckets) for name in ("transactions", "engagement")
                ]
                self._republish(state, buckets, state_dfs)

    def rows(self) -> DataFrame:
        """Read the curated table without its ``bucket`` column."""
        self._open()
        return self.spark.table(self._name).drop("bucket")

    @property
    def _name(self) -> str:
        return catalog.qualified(self.database, self.table)

    @property
    def _whole_note(self) -> str:
        return f"{self.state_dir}/published.json"

    def _whole_buckets(self) -> set[int]:
        """Return the buckets where the table is known to be consistent with the committed state."""
        return set(
            (read_json_metadata(self.spark, self._whole_note) or {}).get("buckets", [])
        )

    @contextmanager
    def _rewriting(self, buckets: Sequence[int]) -> Iterator[None]:
        """Mark these buckets as inconsistent until the block completes successfully."""
        other_buckets = self._whole_buckets().difference(buckets)
        write_json_metadata(
            self.spark, self._whole_note, {"buckets": sorted(other_buckets)}
        )
        yield
        write_json_metadata(
            self.spark,
            self._whole_note,
            {"buckets": sorted(other_buckets.union(buckets))},
        )

    def _state(self) -> BucketedState:
        # Bucket by normalized id so that an erasure finds all variants of an id in one bucket.
        return BucketedState(
            self.spark, self.state_dir, normalize_id("customer_id"), self.buckets
        )

    def _open(self) -> BucketedState:
        """Return the state after ensuring that the table exists and belongs to it."""
        state = self._state()
        catalog.ensure_database(self.spark, self.database)
        table_schema = CURATED_ROW[:].add("bucket", "integer")
        catalog.declare_table(self.spark, self._name, table_schema, _PARTITION_COLUMNS)
        self.spark.catalog.refreshTable(self._name)
        state.claim(self._name)
        if "bucket" not in (empty_df := self.spark.table(self._name)).columns:
            catalog.replace_table(
                empty_df.withColumn("bucket", F.lit(0)), self._name, _PARTITION_COLUMNS
            )
        return state

    def _republish(
        self,
        state: BucketedState,
        buckets: list[int],
        state_dfs: list[DataFrame],
        run_time: datetime | None = None,
    ) -> None:
        """Rebuild entire buckets from the state, which also repairs interrupted writes.

        Transactions, engagement and load timestamps are shuffled once, directly to the tasks that
        write the output files.
        """
        table_schema = self.spark.table(self._name).schema
        transactions, engagement = state_dfs
        customers = transactions.select("customer_id").union(
            engagement.select("customer_id")
        )
        partitioner = CoPartitioner(
            customers, state.bucket, buckets, "customer_id", spread_by="txn_id"
        )
        cleansed = with_defaults(transactions)
        scores = customer_engagement(engagement)
        joined = left_join(
            partitioner.deal(cleansed),
            partitioner.copy(scores),
            ["customer_id"],
            within=["task"],
        )
        curated = finalize_curated_rows(joined, run_time, self.high_value_amount)
        curated = curated.withColumn(
            "loyalty_points", cast_loyalty_points(table_schema)
        )
        if "stamps" in state:
            curated = _restore_load_timestamps(
                curated, partitioner.deal(state.read("stamps", buckets))
            )
        self._publish(
            curated.select(*CURATED_ROW.names, state.bucket.alias("bucket")), buckets
        )
        load_timestamps = _with_content_hash(self._published(buckets)).select(
            _LOAD_TIMESTAMP_COLUMNS
        )
        state.write("stamps", load_timestamps, buckets, cluster=False)

    def _published(self, buckets: list[int]) -> DataFrame:
        return self.spark.table(self._name).filter(F.col("bucket").isin(buckets))

    def _publish(self, df: DataFrame, buckets: list[int]) -> None:
        """Overwrite these buckets with ``df``, which should already be clustered by bucket."""
        with concurrent_output_writers(self.spark), session_settings(
            self.spark, _COMPRESSION_SETTINGS
        ):
            catalog.replace_where(df, self._name, F.col("bucket").isin(buckets))


def _merge_transactions(
    state: BucketedState, updates: DataFrame, buckets: list[int]
) -> DataFrame:
    """Upsert transactions into the state, using one shuffle for deduplication and file layout."""
    versions = state.with_committed("transactions", updates, buckets).withColumn(
        "bucket", state.bucket
    )
    latest = combine_by_range(
        versions,
        _LAYOUT_COLUMNS,
        lambda df: keep_latest(df, _LAYOUT_COLUMNS, ["version"]),
    )
    return state.write("transactions", latest.drop("bucket"), buckets, cluster=False)


def _restore_load_timestamps(
    curated: DataFrame, load_timestamps: DataFrame
) -> DataFrame:
    """Restore the previous load timestamp of unchanged rows."""
    previous = load_timestamps.withColumnRenamed("load_timestamp", "earlier")
    joined = lookup_join(
        _with_content_hash(curated), previous, _CONTENT_KEY, within=["task"]
    )
    return joined.withColumn("load_timestamp", F.coalesce("earlier", "load_timestamp"))


def _newest(transaction_versions: DataFrame) -> DataFrame:
    return keep_latest(transaction_versions, TRANSACTION_KEY, ["version"])


def _with_content_hash(curated: DataFrame) -> DataFrame:
    """Add a hash of all curated columns except the load timestamp."""
    values = F.struct(*(name for name in CURATED_ROW.names if name != "load_timestamp"))
    return curated.withColumn("content", F.xxhash64(F.to_json(values)))
