"""Erase customers from every data store and suppress them in later batches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.text import ascii_lower, normalize_id
from shopweave.operators.joins import lookup_join, anti_join
from shopweave.operators.sizing import broadcast_if_small
from shopweave.plans.customer import engagement
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.customer.web import flat_transactions
from shopweave.plans.ingest.json_feeds import all_rejects
from shopweave.session import run_concurrently
from shopweave.sinks.buckets import BucketedState
from shopweave.storage import make_folder
from shopweave.workspace import Materializer, scratch

_UNIT_KEY = ["source", "source_id", "unit_no"]


def without_customers(customer_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """Drop the given customers' rows, ignoring surrounding spaces and ASCII case in row ids."""
    erased_ids = broadcast_if_small(customer_ids.toDF("erased_id"))
    return rows.join(
        erased_ids, normalize_id("customer_id") == erased_ids["erased_id"], "left_anti"
    )


def without_mentions(customer_ids: DataFrame, units: DataFrame) -> DataFrame:
    """Drop quarantined records whose ``raw_text`` contains any of the ids as a whole word.

    Each id's regex is only evaluated on records that contain the id's longest alphanumeric token.
    """
    tokenize_sql = "regexp_extract_all({}, '[a-z0-9]+', 0)"
    tokens_with_length = f"transform({tokenize_sql.format('customer_id')}, run -> struct(length(run), run))"
    escaped_id = r"regexp_replace(customer_id, r'\p{Punct}', r'\\$0')"
    id_patterns = customer_ids.selectExpr(
        f"coalesce(array_max({tokens_with_length}).run, '') AS run",
        f"concat('(?<![a-z0-9])', {escaped_id}, '(?![a-z0-9])') AS pattern",
    )
    texts = units.select(*_UNIT_KEY, ascii_lower("raw_text").alias("text"))
    distinct_tokens = f"array_union({tokenize_sql.format('text')}, array(''))"
    tokens = texts.selectExpr(*_UNIT_KEY, f"explode({distinct_tokens}) AS run")
    candidates = lookup_join(tokens, id_patterns, ["run"], "inner").groupBy(_UNIT_KEY)
    candidates = texts.join(
        candidates.agg(F.collect_list("pattern").alias("patterns")), _UNIT_KEY
    )
    return anti_join(
        units, candidates.filter("exists(patterns, p -> text RLIKE p)"), _UNIT_KEY
    )


@dataclass(frozen=True)
class CustomerStores:
    """Manages the curated table, its merge state, both staged sources and the quarantine.

    Batches are ingested through :meth:`deliver`, which drops erased customers' data before anything
    is written. For those customers, ``folder`` retains only their ids, as a suppression list.
    """

    curated: CustomerMerge
    folder: str

    def deliver(
        self,
        batch_id: str,
        web: DataFrame,
        logs: DataFrame,
        payloads: DataFrame,
        lines: DataFrame,
    ) -> None:
        """Merge a batch into all stores and quarantine its malformed raw records."""
        erased_ids = self.erased_ids()
        rejects = all_rejects(payloads, lines)
        with scratch(self._spark) as materialize:
            web, web_buckets = _materialize_with_buckets(
                without_customers(erased_ids, web), materialize, self._staging
            )
            logs, log_buckets = _materialize_with_buckets(
                without_customers(erased_ids, logs), materialize, self._staging
            )
            run_concurrently(
                self._spark,
                lambda: self.curated.merge(batch_id, web, logs),
                lambda: self._stage(
                    batch_id, web, logs, sorted({*web_buckets, *log_buckets})
                ),
                lambda: self._set_aside(batch_id, rejects, erased_ids, materialize),
            )

    def erase(self, requests: DataFrame) -> None:
        """Delete each requested ``customer_id`` from all stores, including superseded versions.

        The ids are recorded first, so no batch can reintroduce them while the erasure is in
        progress. Erasure is idempotent and must be rerun if interrupted.
        """
        customer_ids = requests.select(normalize_id("customer_id").alias("customer_id"))
        staging = self._staging
        quarantine = self._quarantine
        with scratch(self._spark) as materialize:
            customer_ids = materialize(
                customer_ids.filter("customer_id != ''").distinct()
            )
            new_ids = anti_join(customer_ids, self.erased_ids(), ["customer_id"])
            new_ids.write.mode("append").parquet(self._erased)
            drop_erased = partial(without_customers, customer_ids)
            run_concurrently(
                self._spark,
                lambda: self.curated.erase(customer_ids, drop_erased),
                lambda: staging.purge(staging.buckets_of(customer_ids), drop_erased),
                lambda: quarantine.purge(
                    quarantine.all_buckets, partial(without_mentions, customer_ids)
                ),
            )

    def erased_ids(self) -> DataFrame:
        """Return the trimmed, lowercased ids of all erased customers."""
        make_folder(self._spark, self._erased)
        return self._spark.read.schema("customer_id string").parquet(self._erased)

    def contents(self) -> dict[str, DataFrame]:
        """Return the contents of each store, keyed by store name."""
        return {
            "curated": self.curated.rows(),
            "web_stage": self._staging.read("transactions"),
            "engagement_stage": engagement.rollup_metrics(
                self._staging.read("engagement")
            ),
            "quarantine": self._quarantine.read("units"),
        }

    @property
    def _spark(self) -> SparkSession:
        return self.curated.spark

    @property
    def _erased(self) -> str:
        return f"{self.folder}/erased_ids"

    @property
    def _staging(self) -> BucketedState:
        path = f"{self.folder}/staging"
        bucket_key = normalize_id("customer_id")
        return BucketedState(self._spark, path, bucket_key, self.curated.buckets)

    @property
    def _quarantine(self) -> BucketedState:
        path = f"{self.folder}/quarantine"
        bucket_key = F.col("source_id")
        return BucketedState(self._spark, path, bucket_key, self.curated.buckets)

    def _stage(
        self, batch_id: str, web: DataFrame, logs: DataFrame, buckets: list[int]
    ) -> None:
        staging = self._staging
        if not staging.holds(batch_id):
            combine = partial(engagement.roll_up, keys=engagement.LOYALTY_STATE_KEY)
            staging.extend("transactions", flat_transactions(web), buckets)
            staging.extend(
                "engagement", engagement.loyalty_state_rollup(logs), buckets, combine
            )
            staging.commit(buckets, batch_id)

    def _set_aside(
        self,
        batch_id: str,
        rejects: DataFrame,
        erased_ids: DataFrame,
        materialize: Materializer,
    ) -> None:
        quarantine = self._quarantine
        if not quarantine.holds(batch_id):
            # The id search scans the rejects three times, and each scan would reparse both feeds.
            # They may still mention erased customers, so cache them instead of writing them out.
            rejects.persist()
            try:
                rejects.count()
                units, buckets = _materialize_with_buckets(
                    without_mentions(erased_ids, rejects), materialize, quarantine
                )
            finally:
                rejects.unpersist(blocking=True)
            quarantine.extend("units", units, buckets)
            quarantine.commit(buckets, batch_id)


def _materialize_with_buckets(
    rows: DataFrame, materialize: Materializer, state: BucketedState
) -> tuple[DataFrame, list[int]]:
    """Return the materialized rows and their buckets in ``state``, observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.collect_set(state.bucket).alias("buckets"))
    )
    return materialized, sorted(observation.get["buckets"])
