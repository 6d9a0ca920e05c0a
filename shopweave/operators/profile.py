"""Exact profiles of flat columns and nested fields."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructType,
)

from shopweave.schemas import type_name


def column_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return row, null and distinct counts, plus numeric min, max and mean, per group and column.

    Pre-aggregating by value spreads a large group across partitions and collapses duplicates
    before the shuffle.
    """

    def to_value_struct(name: str) -> Column:
        data_type = df.schema[name].dataType
        # Compare doubles numerically and other types as strings, which keeps large integers exact.
        text = F.lit(None) if isinstance(data_type, DoubleType) else F.col(name)
        number = F.col(name) if isinstance(data_type, NumericType) else F.lit(None)
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = df.select(*keys, F.inline(F.array(*map(to_value_struct, columns))))
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(
        F.count("*").alias("copies")
    )
    metrics = {
        "row_count": "sum(copies)",
        "null_count": "sum(IF(text IS NULL AND number IS NULL, copies, 0))",
        "distinct_count": "count_if(text IS NOT NULL OR number IS NOT NULL)",
        "min_value": "min(number)",
        "max_value": "max(number)",
        "mean_value": "sum(number * copies) / sum(copies) FILTER (WHERE number IS NOT NULL)",
    }
    return value_counts.groupBy(*keys, "column_name").agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def field_profile(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the data type and the total, null and empty counts for each nested path.

    The total (``slots``) counts non-null parents for a struct field, and elements for ``list[]``.
    """
    roots = [
        _FieldNode(field.name, field.dataType, F.col(field.name), F.lit(True))
        for field in schema
    ]
    return reduce(DataFrame.union, _profile_levels(df, roots))


class _FieldNode(NamedTuple):
    """A field's path, type and value, and whether its parent is present in the row."""

    path: str
    data_type: DataType
    value: Column
    exists: Column


def _profile_levels(df: DataFrame, roots: Sequence[_FieldNode]) -> Iterator[DataFrame]:
    """Profile all fields reachable without an explode in one pass, then recurse into each array."""
    nodes = [node for root in roots for node in _walk_fields(root)]
    stats = df.agg(F.array(*map(_field_stats, nodes)).alias("reports"))
    yield stats.select(F.inline("reports"))
    for path, data_type, value, _ in nodes:
        if isinstance(data_type, ArrayType):
            element = _FieldNode(
                f"{path}[]", data_type.elementType, F.col("element"), F.lit(True)
            )
            yield from _profile_levels(
                df.select(F.explode(value).alias("element")), [element]
            )


def _walk_fields(place: _FieldNode) -> Iterator[_FieldNode]:
    yield place
    if isinstance(place.data_type, StructType):
        for field in place.data_type:
            path = f"{place.path}.{field.name}"
            value = place.value[field.name]
            yield from _walk_fields(
                _FieldNode(path, field.dataType, value, place.value.isNotNull())
            )


def _field_stats(place: _FieldNode) -> Column:
    length_fn = {StringType: F.octet_length, ArrayType: F.array_size}.get(
        type(place.data_type)
    )
    return F.struct(
        F.lit(place.path).alias("path"),
        F.lit(type_name(place.data_type)).alias("data_type"),
        F.count_if(place.exists).alias("slots"),
        F.count_if(place.exists & place.value.isNull()).alias("null_count"),
        F.count_if(length_fn(place.value) == 0 if length_fn else F.lit(False)).alias(
            "empty_count"
        ),
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Summarise each column of a flat table: type, range, and row, null, empty and distinct counts.

    Values are counted map-side first, so a frequent value is shuffled only once per task.
    """
    value_structs, metadata_structs = [], []
    for column_no, (name, data_type) in enumerate(df.dtypes, 1):
        value = df[name]
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        # Adding zero normalises -0.0 to 0.0; they are equal but cast to different strings.
        representations = [
            (
                F.lit(None)
                if data_type == "timestamp"
                else value + 0 if is_numeric else value
            ),
            value if is_numeric else F.lit(None),
            value if data_type == "timestamp" else F.lit(None),
        ]
        value_schema = (
            "struct<column_no: int, text: string, number: double, time: timestamp>"
        )
        value_structs.append(
            F.struct(F.lit(column_no), *representations).cast(value_schema)
        )
        metadata_structs.append(
            F.struct(F.lit(name), F.lit(column_no), F.lit(data_type))
        )

    by_value = df.select(F.inline(F.array(value_structs))).groupBy(
        "column_no", "text", "number", "time"
    )
    is_null = "text IS NULL AND time IS NULL"
    counts = {
        "row_count": "sum(count)",
        "null_count": f"sum(count) FILTER (WHERE {is_null})",
        "empty_count": "sum(count) FILTER (WHERE text = '')",
        "distinct_count": f"count_if(NOT ({is_null}))",
    }
    ranges = {
        f"{agg}_{name}": f"{agg}({column})"
        for name, column in (("value", "number"), ("time", "time"))
        for agg in ("min", "max")
    }
    metrics = (F.expr(f"{sql} AS {name}") for name, sql in (counts | ranges).items())
    stats = by_value.count().groupBy("column_no").agg(*metrics)
    metadata_columns = ["column_name", "column_no", "data_type"]
    metadata = (
        df.sparkSession.range(1)
        .select(F.inline(F.array(metadata_structs)))
        .toDF(*metadata_columns)
    )
    summary = metadata.join(stats, "column_no", "left").fillna(0, list(counts))
    return summary.select(*metadata_columns, *counts, *ranges)
