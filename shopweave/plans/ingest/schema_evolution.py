"""Schema evolution: add new API fields to the staged transactions table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from shopweave.operators.nested import flatten
from shopweave.plans.customer.web import TRANSACTION_COLUMNS
from shopweave.schemas import BIGINT, BOOLEAN, DOUBLE, TEXT, WEB_RECORD, record
from shopweave.session import session_settings
from shopweave.sinks import catalog
from shopweave.sources.json_records import (
    ALLOW_DUPLICATE_KEYS_SETTINGS,
    accepted_records,
    bodies_to_units,
    parse_units,
)
from shopweave.sources.payloads import successful_calls

_NUMERIC_TYPES = ["BIGINT", "DECIMAL", "DOUBLE"]
# Supported column types for new fields, mapped to the JSON value types that each accepts.
_COMPATIBLE_TYPES = {
    TEXT: ["STRING", *_NUMERIC_TYPES],
    BIGINT: ["BIGINT"],
    DOUBLE: _NUMERIC_TYPES,
    BOOLEAN: ["BOOLEAN"],
}


class NewField(NamedTuple):
    """A field missing from the declared schema, at a path such as ``transactions[].coupon``."""

    path: str
    column: str
    data_type: DataType


def append_with_new_fields(
    payloads: DataFrame, table: str, fields: Sequence[NewField]
) -> DataFrame:
    """Add columns for ``fields``, append the payloads' transactions, and return the table.

    Existing rows are not rewritten and read as null in the new columns. A new field never causes a
    record to be rejected: its column is null if the value is missing or has an incompatible type.
    """
    spark = payloads.sparkSession
    schema = WEB_RECORD
    paths = dict(TRANSACTION_COLUMNS)
    column_exprs = {}
    for path, column, data_type in fields:
        schema, paths[column], subpath = _with_variant(schema, path.split("."))
        value = F.try_variant_get(column, ".".join(["$", *subpath]), "variant")
        column_exprs[column] = _cast_if_compatible(value, data_type)

    catalog.add_columns(spark, table, record(**{f.column: f.data_type for f in fields}))
    records = accepted_records(
        parse_units(bodies_to_units(successful_calls(payloads)), schema)
    )
    transactions = flatten(records, "transactions", paths).withColumns(column_exprs)
    with session_settings(spark, ALLOW_DUPLICATE_KEYS_SETTINGS):
        return catalog.append_rows(transactions, table)


def _with_variant(
    schema: StructType, segments: list[str]
) -> tuple[StructType, str, list[str]]:
    """Add a variant at the first undeclared segment and return (schema, variant path, subpath)."""
    segment, *subpath = segments
    fields = {field.name: field.dataType for field in schema}
    name = segment.removesuffix("[]")
    field_type = fields.setdefault(name, VariantType())
    if isinstance(field_type, VariantType):
        return record(**fields), segment, subpath
    is_array = isinstance(field_type, ArrayType)
    inner_type = field_type.elementType if is_array else field_type
    if not subpath or not isinstance(inner_type, StructType):
        raise ValueError(f"the field {name} is declared already")
    inner_type, path, subpath = _with_variant(inner_type, subpath)
    fields[name] = ArrayType(inner_type) if is_array else inner_type
    return record(**fields), f"{segment}.{path}", subpath


def _cast_if_compatible(value: Column, data_type: DataType) -> Column:
    value_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        value_type.isin(_COMPATIBLE_TYPES[data_type]), value.try_cast(data_type)
    )
