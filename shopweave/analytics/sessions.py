"""Session analytics: engagement trends, device activity, funnels and attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.dates import format_month, month_index, parse_date
from shopweave.functions.scoring import engagement_score
from shopweave.operators.absorption import absorption_probabilities
from shopweave.operators.ordered import with_running_aggregates
from shopweave.plans.customer.engagement import (
    deduplicate_sessions,
    versioned_sessions,
    explode_sessions,
)
from shopweave.plans.customer.web import with_txn_date

CHECKOUT_PAGE = "checkout"

# Ordered funnel steps, each mapped to the SQL predicate a page view must match to reach it.
FUNNEL_STEPS = {
    "reached_product": "startswith(page, 'product/')",
    "reached_cart": "page = 'cart'",
    "reached_checkout": f"page = '{CHECKOUT_PAGE}'",
}

# Additive aggregates over session rows.
_SESSION_AGGREGATES = {
    "total_sessions": "count(session_id)",
    "total_engagement_sec": "zeroifnull(sum(session_duration_sec))",
    "page_views": "sum(array_size(pages_viewed))",
    "page_lists": "count(pages_viewed)",
}


def _aggregate_sessions(logs: DataFrame, period: Column, *group_cols: str) -> DataFrame:
    """Aggregate sessions with a valid date by ``group_cols`` and a period derived from ``day``."""
    session_cols = [
        "session_id",
        "session_duration_sec",
        "pages_viewed",
        "session_date",
    ]
    sessions = explode_sessions(logs, *group_cols, *session_cols).withColumn(
        "day", parse_date("session_date")
    )
    return (
        sessions.filter("day IS NOT NULL")
        .groupBy(*group_cols, period)
        .agg(
            *(
                F.expr(agg_expr).alias(name)
                for name, agg_expr in _SESSION_AGGREGATES.items()
            )
        )
    )


def score_trend(logs: DataFrame, months: int = 3) -> DataFrame:
    """Compute engagement over the trailing calendar months for each customer and active month.

    Sessions are pre-aggregated by month, so each customer's window has one row per month.
    """
    customer_logs = logs.filter("customer_id IS NOT NULL")
    monthly = _aggregate_sessions(
        customer_logs, F.trunc("day", "MM").alias("month"), "customer_id"
    )
    customer_window = Window.partitionBy("customer_id").orderBy(month_index("month"))
    trailing_window = customer_window.rangeBetween(1 - months, 0)
    scored = monthly.withColumns(
        {name: F.sum(name).over(trailing_window) for name in _SESSION_AGGREGATES}
    ).withColumn(
        "engagement_score",
        engagement_score("total_engagement_sec", "page_views", "page_lists"),
    )
    return scored.select(
        "customer_id",
        format_month("month").alias("session_month"),
        "total_sessions",
        "total_engagement_sec",
        "engagement_score",
        F.lag("engagement_score").over(customer_window).alias("previous_score"),
    )


def device_activity(logs: DataFrame) -> DataFrame:
    """Compute session metrics and daily and weekly active customers by day, device type and OS.

    Each day a customer is active expands to a seven-day interval, truncated before their next
    visit. The intervals never overlap, so counting them gives exact weekly active customers.
    """
    device_cols = ["device_type", "device_os"]
    visits = _aggregate_sessions(logs, F.col("day"), *device_cols, "customer_id")
    next_visit = F.lead("day").over(
        Window.partitionBy(*device_cols, "customer_id").orderBy("day")
    )
    expanded_visits = visits.withColumn(
        "last_covered", F.least(F.date_add("day", 6), F.date_sub(next_visit, 1))
    ).withColumn(
        "days_since", F.explode(F.sequence(F.lit(0), F.datediff("last_covered", "day")))
    )
    is_visit_day = F.col("days_since") == 0
    daily = expanded_visits.groupBy(
        F.date_add("day", "days_since").alias("session_date"), *device_cols
    ).agg(
        *(
            F.sum(F.when(is_visit_day, F.col(name))).alias(name)
            for name in _SESSION_AGGREGATES
        ),
        F.count(F.when(is_visit_day, F.col("customer_id"))).alias("active_customers"),
        F.count("customer_id").alias("active_customers_7d"),
    )
    return daily.filter("total_sessions IS NOT NULL").select(
        "session_date",
        *device_cols,
        "total_sessions",
        "total_engagement_sec",
        F.try_divide("page_views", "page_lists").alias("avg_pages_per_session"),
        "active_customers",
        "active_customers_7d",
    )


def build_conversion_funnel(logs: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step, by month and device type.

    Each session's page list is reduced to a count of completed steps before the shuffle.
    """
    cases = " ".join(
        f"WHEN {step} THEN {predicate}"
        for step, predicate in enumerate(FUNNEL_STEPS.values())
    )
    merge_expr = f"(taken, page) -> IF(CASE taken {cases} END, taken + 1, taken)"
    steps_completed = F.expr(f"aggregate(pages_viewed, 0, {merge_expr})")
    session_versions = versioned_sessions(
        logs, "session_date", "device_type", "pages_viewed"
    )
    sessions = deduplicate_sessions(
        session_versions.withColumn("steps", steps_completed).drop("pages_viewed")
    )
    month = format_month(parse_date("session_date")).alias("session_month")
    counts = sessions.groupBy(month, "device_type").agg(
        F.count("*").alias("session_count"),
        *(
            F.count_if(F.col("steps") > i).alias(name)
            for i, name in enumerate(FUNNEL_STEPS)
        ),
    )
    return counts.withColumn("conversion", F.expr("reached_checkout / session_count"))


def attribute_purchases(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Enrich each dated transaction with the customer's latest session and prior engagement.

    The latest session may be on the transaction date; prior engagement excludes that date.
    Transactions and daily sessions are unioned into one timeline per customer for running
    aggregates, which avoids joining each transaction to all of the customer's sessions.
    """
    session_cols = ["session_date", "device_type", "session_duration_sec"]
    sessions = deduplicate_sessions(versioned_sessions(logs, *session_cols))
    day_summary = F.struct(
        "day",
        F.max(F.struct("session_id", "device_type")).alias("session"),
        F.count("*").alias("sessions"),
        F.zeroifnull(F.sum("session_duration_sec")).alias("seconds"),
    )
    daily_sessions = (
        sessions.withColumn("day", parse_date("session_date"))
        .filter("day IS NOT NULL")
        .groupBy("customer_id", "day")
        .agg(day_summary.alias("visit"))
    )
    purchases = with_txn_date(transactions).selectExpr(
        "customer_id", "txn_id", "txn_date AS day"
    )
    # Daily session rows have a null txn_id, so they sort before the same day's transactions.
    timeline = with_running_aggregates(
        purchases.dropna().unionByName(daily_sessions, allowMissingColumns=True),
        ["customer_id"],
        ["day", "txn_id"],
        sums={"sessions": F.col("visit.sessions"), "seconds": F.col("visit.seconds")},
        maxima={"latest": F.col("visit")},
    )
    return timeline.filter("txn_id IS NOT NULL").selectExpr(
        "customer_id",
        "txn_id",
        "day AS txn_date",
        "latest.session.*",
        "datediff(day, latest.day) AS days_since_session",
        "zeroifnull(sessions - IF(latest.day = day, latest.sessions, 0)) AS prior_sessions",
        "zeroifnull(seconds - IF(latest.day = day, latest.seconds, 0)) AS prior_engagement_sec",
    )


def count_page_transitions(logs: DataFrame) -> DataFrame:
    """Count page transitions up to each session's first checkout; a null next state is an exit."""
    checkout_position = f"nullif(array_position(pages, '{CHECKOUT_PAGE}'), 0)"
    return (
        explode_sessions(logs, "pages_viewed")
        .selectExpr("array_compact(pages_viewed) AS pages")
        .selectExpr(
            f"slice(pages, 1, int(coalesce({checkout_position}, size(pages)))) AS pages"
        )
        .selectExpr("pages AS state", "slice(pages, 2, size(pages)) AS next_state")
        .selectExpr("inline(arrays_zip(state, next_state))")
        .groupBy("state", "next_state")
        .agg(F.count("*").alias("times"))
    )


def compute_checkout_probabilities(logs: DataFrame) -> DataFrame:
    """Compute the probability of reaching checkout from each page, given observed transitions."""
    probabilities = absorption_probabilities(
        count_page_transitions(logs), CHECKOUT_PAGE
    )
    return probabilities.toDF("page", "view_count", "checkout_probability")
