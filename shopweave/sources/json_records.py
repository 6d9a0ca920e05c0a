"""Strict parsing of JSON units into records with a declared schema.

A unit is a string expected to contain one JSON value: an object (one record) or an array of
objects (one record each). A unit is accepted or rejected as a whole. Missing fields are null,
unknown fields are ignored, and numbers in string fields are coerced to strings.

Spark's parser is lenient in two ways that would let malformed input through:

* It ignores trailing content after the first value. Each unit is therefore wrapped in an envelope
  that ends with a sentinel: if the sentinel is parsed, the parser consumed the entire input.
* It coerces any value to a string. If a string field looks like a boolean, object or array, the
  unit is reparsed with variants in place of strings to distinguish ``true`` from ``"true"``. The
  same applies to decimals rendered in scientific notation, since a variant preserves the digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from shopweave.functions.text import is_blank
from shopweave.operators.projection import select_once
from shopweave.schemas import TEXT, record

# Make variant parsing handle duplicate keys the same way as typed parsing.
ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# SQL predicates for a declared string field, parsed as a string and as a variant respectively.
_MAYBE_NON_STRING_SQL = (
    "{0} IN ('true', 'false') OR left({0}, 1) IN ('{{', '[') "
    "OR instr({0}, '.') IN (2, 3) AND {0} RLIKE '^-?[0-9][.][0-9]+E'"
)
_IS_NON_STRING_SQL = (
    "substring_index(schema_of_variant({0}), '<', 1) IN ('BOOLEAN', 'OBJECT', 'ARRAY')"
)


def bodies_to_units(bodies: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per unit, with ``raw_text`` and a 1-based ``unit_no``.

    A body starting with ``[`` is a single unit regardless of indentation. Others are JSON Lines.
    """
    body = F.col("body")
    lines = F.filter(F.split(body, r"\r?\n"), lambda line: ~is_blank(line))
    units = F.posexplode(F.when(_is_array(body), F.array(body)).otherwise(lines))
    exploded = bodies.select("*", units.alias("unit_no", "raw_text")).drop("body")
    return exploded.withColumn("unit_no", F.col("unit_no") + 1)


def lines_to_units(lines: DataFrame) -> DataFrame:
    """Convert each non-blank ``line_text`` to a unit, in the format of :func:`bodies_to_units`."""
    units = lines.filter(~is_blank("line_text")).withColumn("unit_no", F.lit(1))
    return units.withColumnRenamed("line_text", "raw_text")


def split_record_units(units: DataFrame) -> DataFrame:
    """Split units into one unit per object, with its 1-based position in ``place``."""
    objects = F.from_json(
        _as_array(F.col("raw_text")), ArrayType(TEXT), _STRICT_JSON_OPTIONS
    )
    exploded = units.select(
        *_lineage_columns(units), F.posexplode(objects).alias("place", "raw_text")
    )
    return exploded.withColumn("place", F.col("place") + 1)


def parse_units(units: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid units into ``records``; rejected units get a ``reason`` and keep ``raw_text``.

    The reason is the first match among 'not_json', 'not_record' and 'wrong_type'. Most units are
    parsed once; only ambiguous or rejected units are reparsed.
    """
    text = F.col("raw_text")
    records_sql = "get(_parsed.unit, 0)"
    needs_reparse = F.expr(
        _any_string_field_matches(records_sql, ArrayType(schema), _MAYBE_NON_STRING_SQL)
    )
    as_variants = F.from_json(
        _as_array(text), _strings_to_variants(ArrayType(schema)), _STRICT_JSON_OPTIONS
    )
    parsed = units.withColumn("_parsed", _parse_envelope(text, schema)).withColumn(
        "_variants", F.when(needs_reparse, as_variants)
    )

    is_valid = (
        F.expr("_parsed.unparsed IS NULL AND array_size(_parsed.unit) = 1")
        & (F.col("_parsed.seal") == _hash_sentinel(text))
        & (_is_array(text) | F.expr(f"array_size({records_sql}) = 1"))
        & F.expr(f"forall({records_sql}, item -> item IS NOT NULL)")
        & F.expr(
            f"{_any_string_field_matches('_variants', ArrayType(schema), _IS_NON_STRING_SQL)} IS NOT TRUE"
        )
    )
    reason = (
        F.when(is_valid, None)
        .when(~_is_single_json_value(text), "not_json")
        .when(~_contains_only_objects(text), "not_record")
        .otherwise("wrong_type")
    )
    reparsed_sql = f"try_cast(_variants AS {ArrayType(schema).simpleString()})"
    output_columns = {
        "reason": F.col("reason"),
        "records": F.expr(
            f"IF(reason IS NULL, coalesce({reparsed_sql}, {records_sql}), NULL)"
        ),
        "raw_text": F.expr("IF(reason IS NULL, NULL, raw_text)"),
    }
    return select_once(
        parsed.withColumn("reason", reason), _lineage_columns(units), output_columns
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return one row per record: lineage columns, a 0-based ``element_no`` and its fields."""
    lineage_columns = _lineage_columns(parsed)
    elements = parsed.select(
        *lineage_columns, F.posexplode("records").alias("element_no", "record")
    )
    return elements.select(*lineage_columns, "element_no", "record.*")


def rejected_units(parsed: DataFrame) -> DataFrame:
    """Return the rejected units with their ``reason`` and ``raw_text``."""
    return parsed.filter("reason IS NOT NULL").drop("records")


def variant_records(units: DataFrame) -> DataFrame:
    """Return each object as a variant in ``record``, like a schemaless :func:`accepted_records`."""
    text = F.col("raw_text")
    objects = F.when(
        _is_single_json_value(text) & _contains_only_objects(text),
        F.try_parse_json(_as_array(text)).cast("array<variant>"),
    )
    return units.select(
        *_lineage_columns(units), F.posexplode(objects).alias("element_no", "record")
    )


def _lineage_columns(units: DataFrame) -> list[str]:
    """Return the names of the columns that identify a unit's source."""
    return [
        name for name in units.columns if name not in ("records", "reason", "raw_text")
    ]


def _is_array(text: Column) -> Column:
    return text.rlike(r"\A\s*+\[")


def _as_array(text: Column) -> Column:
    return F.when(_is_array(text), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )


def _hash_sentinel(text: Column) -> Column:
    """Derive a sentinel from the input's own hash, so that the input cannot spoof it."""
    return F.xxhash64(text).cast("string")


def _parse_envelope(text: Column, schema: StructType) -> Column:
    """Wrap and parse text into ``unit`` (values), ``seal`` (sentinel) and ``unparsed`` (on error)."""
    envelope = F.concat(
        F.lit('{"unit":['),
        _as_array(text),
        F.lit('],"seal":'),
        _hash_sentinel(text),
        F.lit("}"),
    )
    envelope_schema = record(
        unit=ArrayType(ArrayType(schema)), seal=TEXT, unparsed=TEXT
    )
    return F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_single_json_value(text: Column) -> Column:
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(","), _hash_sentinel(text), F.lit("]")
    )
    trailing_values = F.slice(
        F.from_json(with_sentinel, ArrayType(TEXT), _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_values.eqNullSafe(F.array(_hash_sentinel(text)))


def _contains_only_objects(text: Column) -> Column:
    """Check whether valid JSON is an object or an array containing only objects."""
    wrapper_schema = record(objects=ArrayType(record()), unparsed=TEXT)
    wrapped = F.concat(F.lit('{"objects":'), _as_array(text), F.lit("}"))
    return F.exists(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: parsed["unparsed"].isNull()
        & F.forall(parsed["objects"], F.isnotnull),
    )


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _strings_to_variants(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _any_string_field_matches(expr: str, data_type: DataType, predicate: str) -> str:
    """Build SQL that checks whether any string field nested in ``expr`` matches ``predicate``."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _any_string_field_matches(
                f"{expr}.`{field.name}`", field.dataType, predicate
            )
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({expr}, item -> {_any_string_field_matches('item', data_type.elementType, predicate)})"
    return predicate.format(expr) if isinstance(data_type, StringType) else "false"
