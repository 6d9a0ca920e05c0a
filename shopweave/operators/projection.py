"""Projections of expressions that are too expensive to evaluate twice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(
    df: DataFrame, passthrough: Sequence[str], computed: Mapping[str, Column]
) -> DataFrame:
    """Select the ``passthrough`` and ``computed`` columns, evaluating each expression once per row.

    Predicate pushdown through a plain ``select`` inlines the selected expressions into the filter,
    so every condition on a parsed field would parse the text again. Spark cannot push such a filter
    through a generator, and this one yields exactly one row per input row.
    """
    values = F.struct(*(column.alias(name) for name, column in computed.items()))
    return df.select(*passthrough, F.inline(F.array(values)))
