"""JSON schema inference: detect drift from the declared schema and flatten by the inferred one."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.operators.joins import lookup_join, semi_join, anti_join
from shopweave.operators.json_census import count_json_paths, format_path
from shopweave.schemas import field_paths, type_name
from shopweave.session import session_settings
from shopweave.sources.json_records import (
    ALLOW_DUPLICATE_KEYS_SETTINGS,
    variant_records,
)
from shopweave.workspace import checkpoint

# An object with more distinct field names than this is treated as a map with dynamic keys.
MAP_FIELD_THRESHOLD = 200

# Maps each declared SQL type to its JSON type.
_JSON_TYPES = {
    "struct": "object",
    "array": "array",
    "string": "string",
    "bigint": "number",
    "double": "number",
    "boolean": "boolean",
}

# Inferred column types, narrowest first, mapped to the value kinds that each can hold.
_COLUMN_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"integer"},
    "decimal(38,0)": {"integer", "wide integer"},
    "double": {"integer", "number"},
}
_NESTED_KINDS = {"object", "array", "map"}

# Field names starting at the record root, with None marking each array level.
PathSegments = tuple[str | None, ...]


def parse_variant_records(units: DataFrame) -> DataFrame:
    """Parse each record once into the ``record`` variant. Duplicate keys keep the last value."""
    with session_settings(units.sparkSession, ALLOW_DUPLICATE_KEYS_SETTINGS):
        return checkpoint(variant_records(units))


def schema_drift(records: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Count occurrences by source, path and JSON type, and compare with the declared schemas."""
    declared_types = F.create_map(
        *(
            F.lit(text)
            for source, schema in schemas.items()
            for path, data_type in field_paths(schema)
            for text in (f"{source}:{path}", _JSON_TYPES[type_name(data_type)])
        )
    )
    expected = F.try_element_at(declared_types, F.concat_ws(":", "source", "path"))
    status = (
        F.when(expected.isNull(), "unknown_field")
        .when(expected != F.col("json_type"), "type_differs")
        .otherwise("declared")
    )
    json_type = F.expr("IF(endswith(kind, 'integer'), 'number', kind)")
    return (
        count_json_paths(records, ["source"], "record")
        .filter("kind != 'null'")
        .groupBy(
            "source", format_path("steps").alias("path"), json_type.alias("json_type")
        )
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("status", status)
    )


def infer_paths(
    records: DataFrame, max_fields: int = MAP_FIELD_THRESHOLD
) -> dict[PathSegments, set[str]]:
    """Map each JSON path in the records to the value kinds observed at that path.

    For an object with more than ``max_fields`` distinct field names, fields that make up less than
    ``1 / max_fields`` of its entries are omitted. The object gets the kind 'map' to represent them.
    """
    grouped = count_json_paths(records, [], "record").groupBy("steps")
    paths = grouped.agg(
        F.collect_set("kind").alias("kinds"), F.sum("occurrences").alias("times")
    )
    paths = checkpoint(
        paths.withColumn("parent", F.expr("slice(steps, 1, size(steps) - 1)"))
    )
    fields = paths.filter("element_at(steps, -1) IS NOT NULL")
    object_stats = fields.groupBy("parent").agg(
        F.count("*").alias("names"), F.sum("times").alias("all")
    )
    rare_fields = lookup_join(fields, object_stats, ["parent"]).filter(
        f"names > {max_fields} AND times * {max_fields} < all"
    )
    map_paths = rare_fields.selectExpr(
        "parent AS steps", "array('map') AS kinds"
    ).distinct()
    all_paths = paths.select("steps", "kinds").union(map_paths)

    prefix_expr = (
        "explode(transform(steps, (_, n) -> slice(steps, 1, n + 1))) AS prefix"
    )
    rare_prefixes = rare_fields.selectExpr("steps AS prefix")
    excluded_paths = semi_join(
        all_paths.selectExpr("steps", prefix_expr), rare_prefixes, ["prefix"]
    )
    kinds_by_path: dict[PathSegments, set[str]] = {}
    for path, kinds in anti_join(all_paths, excluded_paths, ["steps"]).collect():
        kinds_by_path.setdefault(tuple(path), set()).update(kinds)
    return dict(sorted(kinds_by_path.items(), key=lambda item: repr(item[0])))


def flatten_inferred(
    records: DataFrame, max_fields: int = MAP_FIELD_THRESHOLD
) -> DataFrame:
    """Flatten the ``record`` variant into one typed column per field found in any record.

    Each record and each array element produces a row, and ``row_of`` identifies the array. A row
    contains only its own values and its ``_position`` in each enclosing array, so every value
    appears exactly once. Rare fields of a map-like object (see :func:`infer_paths`) also produce
    rows, with their ``_key`` and their ``_value`` as JSON.

    A field that is always null or empty becomes a string column. A field that is an object in most
    records and a string in a few keeps its nested fields and also gets a string column, whereas
    Spark's schema inference would collapse it all to a string. Integers are exact up to 38 digits.
    """
    paths = infer_paths(records, max_fields)
    passthrough_cols = [name for name in records.columns if name != "record"]
    output_cols = [*passthrough_cols, "row_of"]
    parent_paths = {path[:-1] for path in paths if path}
    level_dfs = []

    def register_column(*segments: str | None) -> str:
        output_cols.append(_unique_column_name(segments, output_cols))
        return output_cols[-1]

    def flatten_level(
        df: DataFrame, id_cols: list[str], base_path: PathSegments
    ) -> None:
        """Append rows for the ``_item`` variants at ``base_path``, recursing into nested arrays."""
        columns, arrays = [], []
        for path, kinds in paths.items():
            if path[: len(base_path)] != base_path or None in path[len(base_path) :]:
                continue
            value = reduce(_get_variant_field, path[len(base_path) :], F.col("_item"))
            if (
                kinds - _NESTED_KINDS - {"null"}
                or path not in parent_paths
                and "map" not in kinds
            ):
                columns.append(_cast_scalar(value, kinds).alias(register_column(*path)))
            if "map" in kinds:
                common_fields = [
                    field[-1] for field in paths if field and field[:-1] == path
                ]
                key_col = register_column(*path, "key")
                value_col = register_column(*path, "value")
                entries = _extract_rare_fields(df, id_cols, value, common_fields).toDF(
                    *id_cols, key_col, value_col
                )
                level_dfs.append(
                    entries.withColumn("row_of", F.lit(_label(path) + "{}"))
                )
            if (*path, None) in paths:
                arrays.append((path, value))
        level_dfs.append(
            df.select(*id_cols, F.lit(_label(base_path)).alias("row_of"), *columns)
        )
        for path, value in arrays:
            position_col = register_column(*path, "position")
            elements = F.posexplode(value.try_cast("array<variant>")).alias(
                position_col, "_item"
            )
            flatten_level(
                df.select(*id_cols, elements), [*id_cols, position_col], (*path, None)
            )

    flatten_level(records.withColumnRenamed("record", "_item"), passthrough_cols, ())
    return reduce(stacked, level_dfs).select(output_cols)


def stacked(one: DataFrame, other: DataFrame) -> DataFrame:
    """Union two DataFrames by name, casting columns with conflicting types to string."""
    other_types = dict(other.dtypes)
    conflicting_cols = [
        name for name, dtype in one.dtypes if other_types.get(name, dtype) != dtype
    ]
    string_casts = {name: F.col(name).cast("string") for name in conflicting_cols}
    one, other = one.withColumns(string_casts), other.withColumns(string_casts)
    return one.unionByName(other, allowMissingColumns=True)


def _label(path: PathSegments) -> str:
    return "record" + "".join(
        "[]" if segment is None else f".{segment}" for segment in path
    )


def _get_variant_field(parent: Column, name: str) -> Column:
    if name.isidentifier():
        return F.try_variant_get(parent, f"$.{name}", "variant")
    return F.try_element_at(parent.try_cast("map<string, variant>"), F.lit(name))


def _extract_rare_fields(
    df: DataFrame, id_cols: list[str], value: Column, common_fields: list
) -> DataFrame:
    entries = F.explode(value.try_cast("map<string, variant>"))
    exploded = df.select(*id_cols, entries.alias("_k", "_v"))
    excluded_keys = [name for name in common_fields if name is not None]
    return exploded.filter(~F.col("_k").isin(excluded_keys)).withColumn(
        "_v", F.to_json("_v")
    )


def _cast_scalar(value: Column, kinds: set[str]) -> Column:
    """Cast to the narrowest SQL type that fits all scalar kinds. Nested values become null."""
    scalar_kinds = kinds - _NESTED_KINDS - {"null"} or {"string"}
    candidates = (
        name for name, allowed in _COLUMN_TYPES.items() if scalar_kinds <= allowed
    )
    cast_value = value.try_cast(next(candidates, "string"))
    if not kinds & _NESTED_KINDS:
        return cast_value
    is_nested = F.substring_index(F.schema_of_variant(value), "<", 1).isin(
        "OBJECT", "ARRAY"
    )
    return F.when(~is_nested, cast_value)


def _unique_column_name(path: PathSegments, used_names: Sequence[str]) -> str:
    """Build a sanitized lowercase column name for a path, adding a numeric suffix on collision."""
    name = (
        re.sub(r"[^a-z0-9]+", "_", "_".join(filter(None, path)).lower()).strip("_")
        or "field"
    )
    candidates = (f"{name}_{suffix}" for suffix in count(2))
    return (
        name
        if name not in used_names
        else next(c for c in candidates if c not in used_names)
    )
