"""Flatten nested web records into transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_iso_timestamp, to_utc_date
from shopweave.functions.text import empty_to_null
from shopweave.operators.nested import flatten
from shopweave.operators.ranking import keep_latest

TRANSACTION_KEY = ["customer_id", "txn_id"]
# Sort key that orders web records by delivery.
WEB_DELIVERY_ORDER = ("pulled_at", "record_id")

# Maps each output column to its field path in a web record.
TRANSACTION_COLUMNS = {
    "customer_id": "customer_id",
    "name": "name",
    "region": "region",
    "signup_date": "signup_date",
    "email": "contact.email",
    "city": "contact.address.city",
    "country": "contact.address.country",
    "txn_id": "transactions[].txn_id",
    "txn_amount": "transactions[].amount",
    "txn_currency": "transactions[].currency",
    "txn_category": "transactions[].category",
    "txn_status": "transactions[].status",
    "txn_timestamp": "transactions[].timestamp",
    "newsletter_opt_in": "preferences.newsletter",
}

TRANSACTION_DEFAULTS = {"txn_amount": 0.0, "txn_status": "unknown"}


def flat_transactions(
    web: DataFrame,
    keep: Sequence[str] = (),
    position: str | None = None,
    only: Sequence[str] = tuple(TRANSACTION_COLUMNS),
) -> DataFrame:
    """Explode to one row per transaction. A record with none gets a row with null ``txn_`` columns.

    ``keep`` lists passthrough columns, which come first in the output. Fields not in ``only`` are
    pruned at read time, which a later ``select`` cannot achieve.
    """
    columns = {name: name for name in keep} | {
        name: TRANSACTION_COLUMNS[name] for name in only
    }
    return flatten(web, "transactions", columns, position)


def versioned_transactions(
    web: DataFrame, delivery_order: Sequence[str] = WEB_DELIVERY_ORDER
) -> DataFrame:
    """Flatten transactions and add a ``version`` struct that increases with delivery order."""
    flattened = flat_transactions(web, keep=delivery_order, position="position")
    return flattened.select(
        *TRANSACTION_COLUMNS, F.struct(*delivery_order, "position").alias("version")
    )


def deduplicate_transactions(versioned: DataFrame) -> DataFrame:
    """Return the latest version of each transaction that has a customer ID, with defaults applied.

    A customer's transactions with a null ``txn_id`` share a key and are treated as duplicates.
    """
    latest = keep_latest(
        versioned.filter("customer_id IS NOT NULL"), TRANSACTION_KEY, ["version"]
    )
    return with_defaults(latest)


def with_defaults(versioned: DataFrame) -> DataFrame:
    """Drop ``version``, fill in default values, and convert empty regions to null."""
    filled = versioned.drop("version").fillna(TRANSACTION_DEFAULTS)
    return filled.withColumn("region", empty_to_null("region"))


def current_transactions(web: DataFrame) -> DataFrame:
    """Return flattened, deduplicated transactions as stored in the curated table."""
    return deduplicate_transactions(versioned_transactions(web))


def with_txn_date(transactions: DataFrame) -> DataFrame:
    """Add ``txn_date``: the UTC date of ``txn_timestamp``, or null if it cannot be parsed."""
    return transactions.withColumn(
        "txn_date", to_utc_date(parse_iso_timestamp("txn_timestamp"))
    )
