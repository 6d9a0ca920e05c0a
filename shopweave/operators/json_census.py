"""Profiling of schemaless JSON: every path, at any depth, and its value types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shopweave.schemas import BIGINT, TEXT, record

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_COUNT_SCHEMA = record(steps=ArrayType(TEXT), kind=TEXT, occurrences=BIGINT)


def count_json_paths(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the values nested in a variant column by group, path and JSON type.

    ``steps`` holds the path segments: field names, with a null for each array level. ``kind``
    is 'object', 'array', 'string', 'boolean', 'null', 'integer', 'wide integer' (overflows 64
    bits) or 'number'.

    SQL has no recursive traversal, and exploding a variant level by level copies every value once
    per level. Each batch is therefore traversed in Python, and only its counts are shuffled.
    """
    output_schema = StructType([*(df.schema[key] for key in keys), *_PATH_COUNT_SCHEMA])

    def count_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def visit(value: object, path: tuple) -> None:
            overflows_int64 = type(value) is int and not -(2**63) <= value < 2**63
            counts[
                path,
                "wide integer" if overflows_int64 else _JSON_TYPE_NAMES[type(value)],
            ] += 1
            if isinstance(value, dict):
                for name, member in value.items():
                    visit(member, (*path, name))
            elif isinstance(value, list):
                for element in value:
                    visit(element, (*path, None))

        for batch in batches:
            counts: Counter = Counter()
            for *group, text in batch.itertuples(index=False):
                visit(json.loads(text), (tuple(group),))
            output_rows = [
                (*group, segments, json_type, occurrences)
                for ((group, *segments), json_type), occurrences in counts.items()
                if segments
            ]
            yield pd.DataFrame(output_rows, columns=output_schema.names)

    return (
        df.select(*keys, F.to_json(column))
        .mapInPandas(count_values, output_schema)
        .groupBy(*keys, "steps", "kind")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def format_path(segments: Column | str) -> Column:
    """Format path segments as a string such as ``transactions[].amount``."""
    parts = F.transform(
        segments, lambda segment: F.coalesce(F.concat(F.lit("."), segment), F.lit("[]"))
    )
    return F.substr(F.array_join(parts, ""), F.lit(2))
