"""Row and column differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that was 'added', 'removed' or 'changed', using null-safe equality.

    For changed keys, ``changed_columns`` is a sorted, comma-separated list of differing columns.
    """
    value_columns = sorted(set(new_df.columns) - {*keys, *ignore})

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*keys, *value_columns).alias(name))

    join_condition = " AND ".join(f"old.`{key}` <=> new.`{key}`" for key in keys)
    joined = to_struct(old_df, "old").join(
        to_struct(new_df, "new"), F.expr(join_condition), "full"
    )
    changed_columns = [
        F.when(F.expr(f"NOT old.`{name}` <=> new.`{name}`"), name)
        for name in value_columns
    ]
    in_both = F.expr("old IS NOT NULL AND new IS NOT NULL")
    change_type = (
        F.when(in_both, "changed").when(F.isnull("old"), "added").otherwise("removed")
    )
    return joined.select(
        *(F.coalesce(f"new.`{key}`", f"old.`{key}`").alias(key) for key in keys),
        change_type.alias("change_type"),
        F.when(in_both, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
    ).filter("NOT changed_columns <=> ''")
