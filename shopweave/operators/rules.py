"""Row validation rules: named SQL conditions that match the rows to reject."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_valid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep rows for which every rule is false, in one filter that can be pushed down to the scan."""
    return df.filter(" AND ".join(f"NOT ({condition})" for condition in rules.values()))


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule that rejects a row in :func:`filter_valid_rows`, or null."""
    return F.coalesce(
        *(
            F.when(F.expr(f"({condition}) IS NOT FALSE"), name)
            for name, condition in rules.items()
        )
    )
