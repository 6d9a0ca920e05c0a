"""Cleaning transformations for retail invoice lines, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_utc_timestamp, to_utc_date
from shopweave.functions.money import line_total
from shopweave.functions.text import empty_to_null, hash_columns
from shopweave.operators.rules import filter_valid_rows
from shopweave.operators.sizing import combine_by_range, is_large
from shopweave.schemas import RETAIL_SOURCE, require_schema
from shopweave.sinks.files import rebalance_by_partition

# Placeholder for a missing customer ID.
UNKNOWN_CUSTOMER = "UNKNOWN"

# Maps source column names to target column names.
RENAMED_COLUMNS = {
    "invoice": "invoice_id",
    "stockcode": "product_id",
    "description": "product_name",
    "invoicedate": "invoice_date",
    "price": "unit_price",
}

LINE_COLUMNS = [
    "invoice_id",
    "product_id",
    "product_name",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "total_amount",
    "country",
]

# Source lines matching any rule are rejected. Returns and zero-price lines are kept.
REJECTION_RULES = {
    "null_quantity": "quantity IS NULL",
    "null_price": "price IS NULL",
    "zero_quantity": "quantity = 0",
    "negative_price": "price < 0",
}

# Ordered from coarse to fine granularity. Price is excluded because Spark normalizes doubles in
# grouping keys, which would add another shuffle.
_LAYOUT_COLUMNS = (
    "country invoicedate invoice customer_id stockcode description quantity".split()
)


def select_source_columns(raw: DataFrame) -> DataFrame:
    """Validate the schema and select the eight source columns."""
    return require_schema(raw, RETAIL_SOURCE, "retail source").select(
        RETAIL_SOURCE.names
    )


def merge_duplicates(
    lines: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge duplicate source lines with ``merge_fn``, keeping task size bounded.

    Large batch inputs are range-partitioned by country and time. Small inputs skip that step to
    avoid the extra scans.
    """
    if lines.isStreaming or not is_large(lines):
        return merge_fn(lines)
    return combine_by_range(lines, _LAYOUT_COLUMNS, merge_fn)


def cluster_by_country(lines: DataFrame) -> DataFrame:
    """Cluster lines by country right after cleaning; large inputs are already clustered."""
    return lines if is_large(lines) else rebalance_by_partition(lines, ["country"])


def clean_lines(raw: DataFrame) -> DataFrame:
    """Filter, deduplicate and standardize the source lines.

    Deduplication runs on raw values, so lines that match only after standardization are all kept.
    """
    return standardize_lines(distinct_valid_lines(raw)).select(LINE_COLUMNS)


def distinct_valid_lines(raw: DataFrame) -> DataFrame:
    """Drop invalid source lines and deduplicate the rest."""
    return merge_duplicates(
        filter_valid_rows(select_source_columns(raw), REJECTION_RULES),
        lambda df: df.distinct(),
    )


def line_key() -> Column:
    """Hash the source columns into the deduplication key stored by incremental loads."""
    # Adding zero normalizes a price of -0.0 to 0.0; they compare equal but serialize differently.
    columns = [
        F.col(name) + 0.0 if name == "price" else name for name in RETAIL_SOURCE.names
    ]
    return hash_columns(*columns)


def valid_lines_with_key(raw: DataFrame) -> DataFrame:
    """Drop invalid source lines and add the ``line_key`` column."""
    return filter_valid_rows(select_source_columns(raw), REJECTION_RULES).withColumn(
        "line_key", line_key()
    )


def standardize_lines(lines: DataFrame) -> DataFrame:
    """Rename columns to the target schema, normalize values and add ``total_amount``."""
    return lines.withColumnsRenamed(RENAMED_COLUMNS).withColumns(
        {
            "invoice_date": parse_utc_timestamp("invoice_date"),
            "customer_id": _normalize_customer_id("customer_id"),
            "country": empty_to_null("country"),
            "total_amount": line_total("quantity", "unit_price"),
        }
    )


def _normalize_customer_id(column: str) -> Column:
    """Strip a trailing ``.0`` from numeric IDs and fill missing IDs with ``UNKNOWN_CUSTOMER``.

    Spreadsheets export an ID such as ``13085`` as ``13085.0``.
    """
    normalized_id = F.regexp_replace(empty_to_null(column), r"\A(\d+)\.0\z", "$1")
    return F.coalesce(normalized_id, F.lit(UNKNOWN_CUSTOMER))


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Keep lines with a known customer ID."""
    return lines.filter(F.col("customer_id") != UNKNOWN_CUSTOMER)


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity, which excludes returns."""
    return lines.filter("quantity > 0")


def with_invoice_day(lines: DataFrame) -> DataFrame:
    """Drop lines with a null invoice date and add the UTC date as ``day``."""
    return lines.filter("invoice_date IS NOT NULL").withColumn(
        "day", to_utc_date("invoice_date")
    )
