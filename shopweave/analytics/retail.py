"""Reports on the clean retail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.dates import format_month, month_index
from shopweave.functions.money import sum_amounts, sum_totals, to_amount, make_total
from shopweave.functions.text import empty_to_null
from shopweave.operators.joins import lookup_join, semi_join
from shopweave.operators.ordered import (
    as_of_join,
    exact_median,
    with_running_aggregates,
    with_quantile_bands,
)
from shopweave.operators.sizing import with_scaled_shuffle_partitions
from shopweave.plans.retail.clean import (
    filter_known_customers,
    filter_purchases,
    with_invoice_day,
)
from shopweave.workspace import checkpoint


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute gross revenue, returns and net revenue per country and month.

    Includes net revenue for the year to date and for the same month of the prior year. Lines are
    pre-aggregated by month, so each country's window partition holds one row per month.
    """
    is_sale = F.col("quantity") > 0
    amount = F.col("total_amount")
    monthly = (
        with_invoice_day(lines)
        .groupBy("country", F.trunc("day", "MM").alias("month"))
        .agg(
            F.count_distinct("invoice_id").alias("invoice_count"),
            sum_amounts(F.when(is_sale, amount)).alias("gross"),
            sum_amounts(F.when(~is_sale, -amount)).alias("returned"),
            sum_amounts(amount).alias("net"),
        )
    )
    country_window = Window.partitionBy("country").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("country", F.year("month")).orderBy("month")
    return monthly.select(
        "country",
        format_month("month").alias("invoice_month"),
        "invoice_count",
        to_amount("gross").alias("gross_amount"),
        to_amount("returned").alias("returned_amount"),
        to_amount("net").alias("net_amount"),
        to_amount(sum_totals("net", ytd_window)).alias("year_to_date"),
        to_amount(sum_totals("net", country_window.rangeBetween(-12, -12))).alias(
            "net_year_before"
        ),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Build one header per invoice and customer with its date, country, counts, total and type.

    Distinct products are counted with ``collect_set``, whose size is bounded by the catalog.
    ``count_distinct`` would shuffle all of an invoice's partial aggregates once per product.
    """
    invoice_type = (
        F.when(F.min("quantity") > 0, "sale")
        .when(F.max("quantity") < 0, "return")
        .otherwise("mixed")
    )
    return (
        lines.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id", "customer_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.min("country").alias("country"),
            F.count("*").alias("line_count"),
            F.size(F.collect_set("product_id")).cast("bigint").alias("product_count"),
            F.sum("quantity").alias("units"),
            to_amount(sum_amounts("total_amount")).alias("invoice_total"),
            invoice_type.alias("kind"),
        )
    )


def product_catalog(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent name, median price and first and last invoice dates."""
    name = empty_to_null(F.trim("product_name")).alias("name")
    date_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    by_name_and_price = checkpoint(
        lines.filter("product_id IS NOT NULL")
        .groupBy("product_id", name, "unit_price")
        .agg(
            F.count("*").alias("lines"),
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("last_seen"),
        )
    )
    by_name = by_name_and_price.groupBy("product_id", "name").agg(
        F.sum("lines").alias("lines"), *date_range_aggs
    )
    # The minimum of this key is the most frequent name, with ties broken by ascending name.
    sort_key = F.when(F.isnotnull("name"), F.struct(-F.col("lines"), "name"))
    products = by_name.groupBy("product_id").agg(
        F.min(sort_key)["name"].alias("product_name"),
        F.count("name").alias("name_variants"),
        F.sum("lines").alias("line_count"),
        *date_range_aggs,
    )
    positive_prices = by_name_and_price.filter("unit_price > 0")
    medians = exact_median(
        positive_prices, ["product_id"], "unit_price", "median_price", weight="lines"
    )
    return products.join(medians, "product_id", "left").select(
        "product_id",
        "product_name",
        "name_variants",
        "median_price",
        "line_count",
        "first_seen",
        "last_seen",
    )


def product_ranking(lines: DataFrame) -> DataFrame:
    """Rank products with positive net revenue per country, highest first, with cumulative share."""
    return with_scaled_shuffle_partitions(lines, _compute_product_ranks)


def _compute_product_ranks(lines: DataFrame) -> DataFrame:
    product_revenue = (
        lines.filter("product_id IS NOT NULL")
        .groupBy("country", "product_id")
        .agg(
            sum_amounts("total_amount").alias("net"),
            F.sum("quantity").alias("net_units"),
        )
        .withColumn("net_amount", to_amount("net"))
        .filter("net_amount > 0")
    )
    running_sums = {
        "product_rank": F.lit(1),
        "exact": F.col("net.exact"),
        "huge": F.col("net.huge"),
    }
    ranked = with_running_aggregates(
        product_revenue, ["country"], [F.desc("net_amount"), "product_id"], running_sums
    )
    # Broadcast the totals (one row per country). A shuffle join would move all of a country's
    # products back into one partition.
    totals = ranked.groupBy("country").agg(sum_totals("net").alias("country_net"))
    return lookup_join(ranked, F.broadcast(totals), ["country"]).select(
        "country",
        "product_id",
        "net_amount",
        "net_units",
        F.col("product_rank").cast("int"),
        (to_amount(make_total("exact", "huge")) / to_amount("country_net")).alias(
            "cumulative_share"
        ),
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles based on the number of customers with a strictly lower value, so ties get
    the same score. Scoring a customer only requires looking up the lower bound of each quintile.
    """
    is_sale = F.col("quantity") > 0
    customers = checkpoint(
        with_invoice_day(filter_known_customers(lines))
        .groupBy("customer_id")
        .agg(
            F.max(F.when(is_sale, F.col("day"))).alias("last_purchase"),
            F.count_distinct(F.when(is_sale, F.col("invoice_id"))).alias("frequency"),
            to_amount(sum_amounts("total_amount")).alias("monetary"),
        )
        .filter("last_purchase IS NOT NULL")
    )
    measures = {
        "r_score": F.unix_date("last_purchase"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    latest_purchase_date = customers.agg(F.max("last_purchase")).scalar()
    return with_quantile_bands(customers, measures, 5).select(
        "customer_id",
        F.datediff(latest_purchase_date, "last_purchase").alias("recency_days"),
        "frequency",
        "monetary",
        *measures,
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return line to the customer's latest prior purchase of that product, if any."""
    join_keys = ["customer_id", "product_id"]
    returns = lines.filter("quantity < 0").selectExpr(
        "invoice_id AS return_invoice_id",
        *join_keys,
        "invoice_date AS return_date",
        "-bigint(quantity) AS returned_units",
    )
    returns = checkpoint(returns)
    purchases = filter_purchases(filter_known_customers(lines))
    candidate_sales = semi_join(
        purchases, returns.select(join_keys).distinct(), join_keys
    ).selectExpr(
        *join_keys,
        "invoice_date AS sale_date",
        "invoice_id AS sale_invoice_id",
        "quantity AS sold_units",
        "unit_price AS sale_price",
    )
    return as_of_join(
        returns, candidate_sales, join_keys, "return_date", "sale_date"
    ).select(
        *returns.columns, "sale_invoice_id", "sale_date", "sold_units", "sale_price"
    )
