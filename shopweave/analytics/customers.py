"""Reports on the curated customer table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import format_month, month_index, parse_date
from shopweave.functions.money import sum_amounts, to_amount
from shopweave.functions.scoring import is_high_value
from shopweave.operators.joins import lookup_join
from shopweave.operators.ordered import exact_median, with_row_number
from shopweave.operators.ranking import keep_latest, top_per_group
from shopweave.plans.customer.curate import filter_high_value_or_engaged
from shopweave.plans.customer.web import (
    WEB_DELIVERY_ORDER,
    current_transactions,
    with_txn_date,
)
from shopweave.sinks.files import stage
from shopweave.workspace import checkpoint

# Transaction amounts are not always whole cents, so their sums keep this many decimals.
_AMOUNT_DECIMALS = 10


def _aggregate_by_customer(curated: DataFrame, *keys: str) -> DataFrame:
    """Count transactions per customer and any extra ``keys``, keeping the tier and score."""
    return curated.groupBy(
        "customer_id", "loyalty_tier", "engagement_score", *keys
    ).agg(
        F.count("txn_id").alias("txn_count"),
        F.count_if("is_high_value").alias("high_value_count"),
    )


def get_top_customers(curated: DataFrame, region: str, top_n: int = 20) -> DataFrame:
    """Return the most engaged customers per tier in ``region``, reading only that partition."""
    scored = curated.filter(
        (F.col("region") == region) & F.isnotnull("engagement_score")
    )
    order_by = [F.desc("engagement_score"), "customer_id"]
    ranked = top_per_group(
        _aggregate_by_customer(scored), ["loyalty_tier"], order_by, top_n, "tier_rank"
    )
    metric_columns = ["engagement_score", "txn_count", "high_value_count"]
    return ranked.select("loyalty_tier", "tier_rank", "customer_id", *metric_columns)


def customer_features(curated: DataFrame) -> DataFrame:
    """Build one row per customer with engagement, purchase counts, top category and recency.

    Purchases are rows with a transaction id. Recency is relative to the latest purchase overall.
    """
    customer_columns = [
        "customer_id",
        "loyalty_tier",
        "total_sessions",
        "engagement_score",
    ]
    is_purchase = F.isnotnull("txn_id")
    count_conditions = {
        "txn_count": is_purchase,
        "refunded_count": is_purchase & (F.col("txn_status") == "refunded"),
        "high_value_count": is_purchase & F.col("is_high_value"),
    }
    by_category = (
        with_txn_date(curated)
        .groupBy(
            *customer_columns,
            F.when(is_purchase, F.col("txn_category")).alias("category"),
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(F.when(is_purchase, F.col("txn_date"))).alias("first_txn_date"),
            F.max(F.when(is_purchase, F.col("txn_date"))).alias("last_txn_date"),
        )
    )
    # The minimum of this key is the most frequent category, with ties broken by ascending name.
    sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("txn_count"), "category")
    )
    features = checkpoint(
        by_category.groupBy(customer_columns).agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count("category").alias("category_count"),
            F.min(sort_key)["category"].alias("top_category"),
            F.min("first_txn_date").alias("first_txn_date"),
            F.max("last_txn_date").alias("last_txn_date"),
        )
    )
    latest_txn_date = features.agg(F.max("last_txn_date")).scalar()
    return features.withColumn(
        "recency_days", F.datediff(latest_txn_date, "last_txn_date")
    )


def revenue_rollup(transactions: DataFrame) -> DataFrame:
    """Sum revenue per currency by region, month and category, with subtotals but no grand total.

    ``depth`` is the number of grouping dimensions besides currency, which distinguishes a subtotal
    row from a null dimension value.
    """
    dimensions = ["txn_currency", "region", "txn_month", "txn_category"]
    dated_txns = with_txn_date(transactions.filter("txn_id IS NOT NULL")).withColumn(
        "txn_month", format_month("txn_date")
    )

    def sum_for_status(status: str) -> Column:
        amount = F.when(F.col("txn_status") == status, F.col("txn_amount"))
        return to_amount(sum_amounts(amount, _AMOUNT_DECIMALS))

    grouping_sets = [dimensions[: depth + 1] for depth in range(len(dimensions))]
    totals = dated_txns.groupingSets(grouping_sets, *dimensions).agg(
        (len(dimensions) - 1 - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("txn_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_if(is_high_value("txn_amount")).alias("high_value_count"),
        sum_for_status("completed").alias("completed_amount"),
        sum_for_status("refunded").alias("refunded_amount"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def tier_summary(curated: DataFrame) -> DataFrame:
    """Summarize engagement and high-value buyers by region and tier, counting customers once."""
    group_keys = ["region", "loyalty_tier"]
    by_score = checkpoint(
        _aggregate_by_customer(curated, "region")
        .groupBy(*group_keys, "engagement_score")
        .agg(
            F.count("*").alias("customers"),
            F.expr("count_if(high_value_count > 0) AS buyers"),
        )
    )
    scored_count = F.expr("sum(IF(engagement_score IS NULL, 0, customers))")
    totals = by_score.groupBy(group_keys).agg(
        F.sum("customers").alias("customer_count"),
        scored_count.alias("scored_count"),
        F.sum("buyers").alias("high_value_customers"),
        F.try_divide(F.expr("sum(engagement_score * customers)"), scored_count).alias(
            "mean_score"
        ),
    )
    medians = exact_median(
        by_score, group_keys, "engagement_score", "median_score", weight="customers"
    )
    return lookup_join(totals, medians, group_keys)


def score_deciles(curated: DataFrame) -> DataFrame:
    """Summarize purchases by engagement score decile (1 is highest, 0 is unscored customers)."""
    order_by = [F.desc_nulls_last("engagement_score"), "customer_id"]
    ranked = with_row_number(_aggregate_by_customer(curated), order_by, "place")
    scored_count = ranked.agg(F.count("engagement_score")).scalar()
    decile = F.expr(
        "int(IF(engagement_score IS NULL, 0, 10 * (place - 1) DIV scored + 1))"
    )
    high_value_share = F.expr("avg(IF(high_value_count > 0, 1, 0))")
    deciles = (
        ranked.withColumn("scored", scored_count)
        .groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("customer_count"),
            F.min("engagement_score").alias("min_score"),
            F.max("engagement_score").alias("max_score"),
            F.sum("txn_count").alias("txn_count"),
            high_value_share.alias("high_value_share"),
        )
    )
    overall_share = ranked.agg(high_value_share).scalar()
    return deciles.withColumn("lift", F.try_divide("high_value_share", overall_share))


def cohort_retention(web: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort with a completed purchase by month offset."""
    signups = web.select(
        "customer_id", parse_date("signup_date").alias("signed_up")
    ).dropna()
    cohorts = signups.groupBy("customer_id").agg(
        F.trunc(F.min("signed_up"), "MM").alias("cohort")
    )
    purchase_months = (
        with_txn_date(current_transactions(web))
        .filter("txn_status = 'completed'")
        .select("customer_id", month_index("txn_date").alias("month"))
        .distinct()
    )
    active_counts = (
        lookup_join(purchase_months, cohorts, ["customer_id"], "inner")
        .withColumn("month_offset", F.col("month") - month_index("cohort"))
        .filter("month_offset >= 0")
        .groupBy("cohort", "month_offset")
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return lookup_join(active_counts, cohort_sizes, ["cohort"], "inner").select(
        format_month("cohort").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        F.expr("active_customers / cohort_size AS retention"),
    )


def build_audience(web: DataFrame, curated: DataFrame) -> DataFrame:
    """Build the newsletter audience, with one row per customer and channel.

    Includes only engaged or high-value customers whose latest record is opted in.
    """
    contact_columns = [
        "customer_id",
        "name",
        "contact.email",
        "contact.phone",
        "preferences.*",
    ]
    contacts = web.filter("customer_id IS NOT NULL").select(
        *contact_columns, *WEB_DELIVERY_ORDER
    )
    opted_in = keep_latest(contacts, ["customer_id"], WEB_DELIVERY_ORDER).filter(
        "newsletter"
    )
    segment_columns = ["loyalty_tier", "engagement_score"]
    eligible = (
        filter_high_value_or_engaged(curated)
        .select("customer_id", *segment_columns)
        .distinct()
    )
    channel = F.explode(F.array_distinct(F.array_compact("channels"))).alias("channel")
    return opted_in.join(eligible, "customer_id").select(
        "customer_id", channel, "name", "email", "phone", *segment_columns
    )


def export_audience(contacts: DataFrame, output_dir: str) -> DataFrame:
    """Write the contacts partitioned by channel and return the rows read back."""
    # Empty partition values read back as null. Channels are never null, so restore them to "".
    return stage(contacts, output_dir, ["channel"]).fillna({"channel": ""})
