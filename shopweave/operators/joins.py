"""Equi-joins that adaptive query execution (AQE) can always split when the left side is skewed.

Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step
relies on the join's partitioning. A plain join against ``groupBy(key)`` reuses that aggregation's
shuffle, so a hot key stays in one task. Null-safe keys are hashed differently from plain ones,
which forces the join to use its own shuffles. A side that turns out to be small is still broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join the non-key columns of ``right`` onto ``left``, using null-safe equality on ``keys``.

    Inputs that are already co-partitioned by the ``within`` columns are joined without a shuffle.
    """
    key_aliases = {key: f"_other_{key}" for key in [*within, *keys]}
    join_condition = " AND ".join(
        f"`{key}` {'=' if key in within else '<=>'} `{alias}`"
        for key, alias in key_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Left join without duplicating the key columns. Null keys never match."""
    non_null_right = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return lookup_join(left, non_null_right, keys, within=within)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``, using null-safe equality."""
    return lookup_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys are not in ``right``, using null-safe equality."""
    return lookup_join(left, right.select(*keys), keys, "left_anti")
