"""SCD Type 2 history of each customer's loyalty tier, with validity periods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_date
from shopweave.operators.ranking import keep_latest
from shopweave.sinks import catalog
from shopweave.sinks.buckets import DEFAULT_BUCKETS, BucketedState


def valid_loyalty_states(logs: DataFrame) -> DataFrame:
    """Return the loyalty states that have a customer ID, a tier and a valid date."""
    states = logs.select(
        "customer_id",
        parse_date("loyalty.last_updated").alias("state_date"),
        "loyalty.points",
        "loyalty.tier",
    )
    return states.dropna(subset=["customer_id", "state_date", "tier"])


def _deduplicate_daily_states(states: DataFrame) -> DataFrame:
    return keep_latest(states, ["customer_id", "state_date"], ["points", "tier"])


def tier_periods(states: DataFrame) -> DataFrame:
    """Return one row per contiguous tier period. A customer's window has at most one row a day."""
    date_window = Window.partitionBy("customer_id").orderBy("state_date")
    tier_changed = ~F.col("tier").eqNullSafe(F.lag("tier").over(date_window))
    periods = (
        _deduplicate_daily_states(states)
        .withColumn("period", F.count_if(tier_changed).over(date_window))
        .groupBy("customer_id", "period", "tier")
        .agg(
            F.min("state_date").alias("valid_from"),
            F.max_by("points", "state_date").alias("last_points"),
        )
    )
    period_window = Window.partitionBy("customer_id").orderBy("period")
    valid_to = F.lead("valid_from").over(period_window)
    return periods.select(
        "customer_id",
        "valid_from",
        valid_to.alias("valid_to"),
        F.col("tier").alias("loyalty_tier"),
        F.lag("tier").over(period_window).alias("previous_tier"),
        "last_points",
        valid_to.isNull().alias("is_current"),
    )


@dataclass(frozen=True)
class TierHistory:
    """A history table that merges batches of engagement records idempotently and in any order.

    A late-arriving state can split a period, and the periods alone do not record when the tier
    resumed, so the daily states are stored in ``state_dir``. Both the state and the table are
    partitioned into ``buckets`` by customer, and a merge rebuilds only the affected buckets.
    """

    spark: SparkSession
    table: str
    state_dir: str
    buckets: int = DEFAULT_BUCKETS

    def merge(self, batch_id: str, logs: DataFrame) -> DataFrame:
        """Merge a batch of records and return the rows of the table."""
        state = BucketedState(
            self.spark, self.state_dir, F.col("customer_id"), self.buckets
        )
        new_states = valid_loyalty_states(logs)

        def build_periods(states: DataFrame) -> DataFrame:
            return tier_periods(states).withColumn("bucket", state.bucket)

        catalog.declare_table(
            self.spark, self.table, build_periods(new_states).schema, ["bucket"]
        )
        state.claim(self.table)
        if not state.holds(batch_id):
            buckets = state.buckets_of(new_states)
            periods = build_periods(
                state.extend("states", new_states, buckets, _deduplicate_daily_states)
            )
            catalog.replace_where(
                periods, self.table, F.col("bucket").isin(buckets), ["bucket"]
            )
            state.commit(buckets, batch_id)
        return self.spark.table(self.table).drop("bucket")
