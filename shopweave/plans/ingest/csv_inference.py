"""Per-file type inference for the retail CSV columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_utc_timestamp
from shopweave.functions.text import matches
from shopweave.schemas import RETAIL_HEADER, RETAIL_SOURCE
from shopweave.sources.retail_csv import split_lines
from shopweave.workspace import checkpoint


def _integer_type_check(sql_type: str) -> Callable[[Column], Column]:
    return lambda text: F.when(
        matches(text, r"-?\d+"), text.try_cast(sql_type)
    ).isNotNull()


# Candidate types, narrowest first, mapped to the predicate that a value must satisfy.
_TYPE_CHECKS: dict[str, Callable[[Column], Column]] = {
    "int": _integer_type_check("int"),
    "bigint": _integer_type_check("bigint"),
    "double": lambda text: matches(text, r"-?\d+(?:\.\d+)?"),
    "timestamp": lambda text: parse_utc_timestamp(text).isNotNull(),
}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column, both per file and across all files.

    Lines with unparseable numbers are included, since they are what causes type widening.
    """
    cells = [
        F.struct(
            F.lit(header).alias("column_name"), F.col(f"fields.{name}").alias("text")
        )
        for header, name in zip(RETAIL_HEADER, RETAIL_SOURCE.names)
    ]
    values = split_lines(lines).select(
        "file_name", F.inline(F.when(F.isnotnull("fields"), F.array(*cells)))
    )
    file_stats = checkpoint(
        values.groupBy("file_name", "column_name").agg(
            F.count("text").alias("filled_values"),
            F.count_if(F.isnull("text")).alias("empty_values"),
            *(
                F.count_if(check(F.col("text"))).alias(name)
                for name, check in _TYPE_CHECKS.items()
            ),
        )
    )
    # Small enough to broadcast: one row per header column.
    overall_types = file_stats.groupBy("column_name").agg(
        _narrowest_type(F.sum).alias("overall_type")
    )
    return file_stats.join(F.broadcast(overall_types), "column_name").select(
        "file_name",
        "column_name",
        _narrowest_type(F.col).alias("inferred_type"),
        "overall_type",
        "filled_values",
        "empty_values",
    )


def _narrowest_type(get_count: Callable[[str], Column]) -> Column:
    non_null_count = get_count("filled_values")
    candidates = [
        F.when((non_null_count > 0) & (get_count(name) == non_null_count), name)
        for name in _TYPE_CHECKS
    ]
    return F.coalesce(*candidates, F.lit("string"))
