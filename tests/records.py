"""Factory helpers for building synthetic source records in tests."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopweave.schemas import (
    ENGAGEMENT_DELIVERY,
    RETAIL_SOURCE,
    TEXT,
    WEB_DELIVERY,
    record,
)

RETAIL_SCHEMA = StructType([*RETAIL_SOURCE, *record(extract_name=TEXT)])


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are set to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def web_record(record_number, customer, *transactions, region="NORTH", **fields):
    """Build a web record with ID `record_number` from (txn_id, amount) transaction tuples."""
    return {
        "record_id": record_number,
        "pulled_at": datetime(2025, 1, 1),
        "customer_id": customer,
        "region": region,
        "transactions": [
            {"txn_id": txn_id, "amount": amount} for txn_id, amount in transactions
        ],
    } | fields


def engagement_record(
    record_number, customer, *sessions, tier="gold", points=1, on="2025-01-01"
):
    """Build an engagement record from (duration_sec, page_count) session tuples."""
    return {
        "record_id": record_number,
        "landed_at": datetime(2025, 1, 1),
        "customer_id": customer,
        "sessions": [
            {
                "session_id": f"S{record_number}-{i}",
                "duration_sec": duration_sec,
                "pages_viewed": ["p"] * page_count,
            }
            for i, (duration_sec, page_count) in enumerate(sessions)
        ],
        "loyalty": {"tier": tier, "points": points, "last_updated": on},
    }


def retail_line(invoice="1", **fields):
    return {
        "invoice": invoice,
        "stockcode": "P",
        "description": "PEG",
        "quantity": 2,
        "invoicedate": "2025-03-01 10:15:00",
        "price": 1.5,
        "customer_id": "7.0",
        "country": "Home",
        "extract_name": "one",
    } | fields


def web(spark, *records):
    return create_df(spark, WEB_DELIVERY, records)


def create_engagement_df(spark, *records):
    return create_df(spark, ENGAGEMENT_DELIVERY, records)


def create_retail_df(spark, *lines):
    return create_df(spark, RETAIL_SCHEMA, lines)
