"""Flattening of nested records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten(
    df: DataFrame,
    array_column: str,
    columns: Mapping[str, str],
    position_column: str | None = None,
) -> DataFrame:
    """Explode ``array_column``. A null or empty array yields one row with null element fields.

    ``columns`` maps each output name to a path in the record, such as ``contact.email``, or in
    the element, such as ``transactions[].amount``. ``position_column`` names an optional column
    for the element's array index.

    Spark reads every field of an exploded struct. Zipping the required fields first lets a Parquet
    scan prune the others.
    """
    prefix = f"{array_column}[]."
    element_fields = {
        name: F.col(path.replace("[]", "", 1)).alias(name)
        for name, path in columns.items()
        if path.startswith(prefix)
    }
    elements = F.posexplode_outer(
        F.arrays_zip(*element_fields.values() or [array_column])
    )
    output_columns = [
        F.col(f"_element.{name}" if name in element_fields else path).alias(name)
        for name, path in columns.items()
    ]
    if position_column:
        output_columns.append(F.col("_position").alias(position_column))
    return df.select("*", elements.alias("_position", "_element")).select(
        *output_columns
    )
