"""Schema definitions and validation for the sources and published tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Delivery timestamps have no time zone and are interpreted as UTC.
UTC_TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


WEB_RECORD = record(
    customer_id=TEXT,
    name=TEXT,
    region=TEXT,
    signup_date=TEXT,
    contact=record(
        email=TEXT,
        phone=TEXT,
        address=record(city=TEXT, state=TEXT, country=TEXT, zip=TEXT),
    ),
    transactions=ArrayType(
        record(
            txn_id=TEXT,
            amount=DOUBLE,
            currency=TEXT,
            category=TEXT,
            timestamp=TEXT,
            status=TEXT,
        )
    ),
    preferences=record(newsletter=BOOLEAN, channels=ArrayType(TEXT)),
)

ENGAGEMENT_RECORD = record(
    customer_id=TEXT,
    sessions=ArrayType(
        record(
            session_id=TEXT,
            device=record(type=TEXT, os=TEXT, app_version=TEXT),
            duration_sec=BIGINT,
            pages_viewed=ArrayType(TEXT),
            date=TEXT,
        )
    ),
    loyalty=record(tier=TEXT, points=BIGINT, last_updated=TEXT),
)

# Source records as stored at ingestion, with a record ID and delivery timestamp.
WEB_DELIVERY = StructType([*WEB_RECORD, *record(record_id=BIGINT, pulled_at=UTC_TIME)])
ENGAGEMENT_DELIVERY = StructType(
    [*ENGAGEMENT_RECORD, *record(record_id=BIGINT, landed_at=UTC_TIME)]
)

PAYLOAD = record(payload_id=BIGINT, pulled_at=UTC_TIME, http_status=INT, body=TEXT)

ERASURE_REQUEST = record(request_id=BIGINT, customer_id=TEXT, requested_at=UTC_TIME)

ARCHIVED_LINE = record(line_id=BIGINT, file_name=TEXT, line_text=TEXT)

RETAIL_SOURCE = record(
    invoice=TEXT,
    stockcode=TEXT,
    description=TEXT,
    quantity=INT,
    invoicedate=TEXT,
    price=DOUBLE,
    customer_id=TEXT,
    country=TEXT,
)

# Retail CSV header names, one per column of RETAIL_SOURCE.
RETAIL_HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

# Row schema of the curated customer table, with the partition column last.
CURATED_ROW = record(
    customer_id=TEXT,
    name=TEXT,
    signup_date=TEXT,
    email=TEXT,
    city=TEXT,
    country=TEXT,
    txn_id=TEXT,
    txn_amount=DOUBLE,
    txn_currency=TEXT,
    txn_category=TEXT,
    txn_status=TEXT,
    txn_timestamp=TEXT,
    newsletter_opt_in=BOOLEAN,
    loyalty_tier=TEXT,
    loyalty_points=BIGINT,
    total_sessions=BIGINT,
    total_engagement_sec=BIGINT,
    avg_pages_per_session=DOUBLE,
    engagement_score=DOUBLE,
    is_high_value=BOOLEAN,
    load_timestamp=TimestampType(),
    region=TEXT,
)

# When warehouse setup pre-creates the curated table, loyalty_points is a 32-bit integer.
CURATED_TABLE = record(
    **{field.name: field.dataType for field in CURATED_ROW} | {"loyalty_points": INT}
)

# (actual, expected) type pairs where the actual type can be widened without loss.
_ALLOWED_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class SchemaMismatch(ValueError):
    """Raised when data does not match the expected schema; lists the offending columns."""


def type_name(data_type: DataType) -> str:
    """Return the SQL type name, omitting struct fields and array element types."""
    is_nested = isinstance(data_type, (StructType, ArrayType))
    return data_type.typeName() if is_nested else data_type.simpleString()


def field_paths(
    data_type: DataType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the path and type of every nested field, parents first.

    For example: ``sessions``, ``sessions[]``, ``sessions[].date``.
    """
    if isinstance(data_type, StructType):
        children = [
            (f"{prefix}.{f.name}" if prefix else f.name, f.dataType) for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        children = [(f"{prefix}[]", data_type.elementType)]
    else:
        children = []
    for path, child_type in children:
        yield path, child_type
        yield from field_paths(child_type, path)


def require_schema(
    df: DataFrame, expected_schema: StructType, source: str
) -> DataFrame:
    """Validate ``df`` against the schema at every depth and return it. Extra fields are allowed."""
    actual = {path: type_name(data_type) for path, data_type in field_paths(df.schema)}
    missing: list[str] = []
    errors = []
    for path, data_type in field_paths(expected_schema):
        expected = type_name(data_type)
        if path in actual:
            if (
                actual[path] != expected
                and (actual[path], expected) not in _ALLOWED_TYPE_WIDENINGS
            ):
                errors.append(f"column {path} is {actual[path]}, not {expected}")
        elif not any(
            path.startswith((f"{parent}.", f"{parent}[")) for parent in missing
        ):
            missing.append(path)
            errors.append(f"column {path} is missing")
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")
    return df


def require_columns(
    df: DataFrame, columns: list[str], target: str, exact: bool = False
) -> None:
    """Raise ``SchemaMismatch`` on missing columns, and on extra columns if ``exact`` is set."""
    errors = [f"column {name} is missing" for name in columns if name not in df.columns]
    if exact:
        errors += [
            f"column {name} is not declared"
            for name in df.columns
            if name not in columns
        ]
    if errors:
        raise SchemaMismatch(f"{target}: {'; '.join(errors)}")
