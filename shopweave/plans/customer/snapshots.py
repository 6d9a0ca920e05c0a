"""Point-in-time customer snapshots as of the start of each month.

The sources are read once for all months. Each record becomes a delta to its customer's metrics,
effective from the first snapshot after its delivery. Snapshots are running sums of those deltas.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.scoring import is_high_value
from shopweave.operators.ranking import keep_latest
from shopweave.plans.customer.curate import validate_source_schemas
from shopweave.plans.customer.engagement import (
    RECORD_MEASURES,
    record_totals,
    with_engagement_score,
)
from shopweave.plans.customer.web import TRANSACTION_KEY, versioned_transactions
from shopweave.sinks import catalog

_COUNT_COLUMNS = ["txn_count", "refunded_count", "high_value_count"]


def publish_snapshots(
    web: DataFrame, logs: DataFrame, start_date: date, end_date: date, table: str
) -> DataFrame:
    """Overwrite snapshots from ``start_date`` through ``end_date`` and return the full table."""
    snapshots = monthly_snapshots(web, logs, start_date, end_date)
    spark = web.sparkSession
    catalog.declare_table(spark, table, snapshots.schema, ["snapshot_date"])
    in_range = F.col("snapshot_date").between(start_date, end_date)
    return catalog.replace_where(snapshots, table, in_range).select(snapshots.columns)


def monthly_snapshots(
    web: DataFrame, logs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per month start for each customer with a web record by that date."""
    if start_date.day != 1 or end_date.day != 1 or end_date < start_date:
        raise ValueError(
            "snapshots run from the first of one month to the first of a later one"
        )
    validate_source_schemas(web, logs)
    totals = record_totals(logs, "landed_at").withColumn(
        "since", _effective_snapshot_date("landed_at", start_date)
    )
    deltas = _transaction_deltas(web, start_date).unionByName(
        totals, allowMissingColumns=True
    )
    agg_exprs = {name: F.sum(name) for name in [*_COUNT_COLUMNS, *RECORD_MEASURES]}
    agg_exprs["loyalty"] = F.max("loyalty")
    monthly_deltas = (
        deltas.filter(F.isnotnull("customer_id") & (F.col("since") <= end_date))
        .groupBy("customer_id", "since")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )

    # Each customer's window partition has at most one row per month.
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    valid_until = F.coalesce(
        F.add_months(F.lead("since").over(customer_window), -1), F.lit(end_date)
    )
    running_aggs = {
        name: expr.over(customer_window) for name, expr in agg_exprs.items()
    }
    cumulative = monthly_deltas.withColumns(
        running_aggs | {"until": valid_until}
    ).filter("txn_count IS NOT NULL")
    return with_engagement_score(cumulative).selectExpr(
        "explode(sequence(since, until, INTERVAL 1 MONTH)) AS snapshot_date",
        "customer_id",
        "loyalty_tier",
        "loyalty_points",
        "total_sessions",
        "engagement_score",
        *_COUNT_COLUMNS,
    )


def _effective_snapshot_date(delivery_col: str, start_date: date) -> Column:
    next_month = F.add_months(F.trunc(F.col(delivery_col).cast("date"), "month"), 1)
    return F.greatest(next_month, F.lit(start_date))


def _transaction_deltas(web: DataFrame, start_date: date) -> DataFrame:
    """Compute count deltas from the latest version of each transaction in each month."""
    versioned = versioned_transactions(web)
    dated = versioned.withColumn(
        "since", _effective_snapshot_date("version.pulled_at", start_date)
    )
    latest = keep_latest(dated, [*TRANSACTION_KEY, "since"], ["version"])
    txn_window = Window.partitionBy(*TRANSACTION_KEY).orderBy("since")
    conditions = [
        F.lit(True),
        F.col("txn_status") == "refunded",
        is_high_value("txn_amount"),
    ]
    counts = [
        F.zeroifnull((F.isnotnull("txn_id") & cond).cast("long")) for cond in conditions
    ]
    deltas = [count - F.zeroifnull(F.lag(count).over(txn_window)) for count in counts]
    return latest.select("customer_id", "since", *deltas).toDF(
        "customer_id", "since", *_COUNT_COLUMNS
    )
