"""Running totals, row numbers, medians and as-of joins over groups of any size.

A window function sorts each group in a single task. These operators instead range partition the
data into similarly sized partitions (``_slice``), compute within each one, and then apply offsets
from the preceding partitions. Range boundaries are sampled, so the partitioned data is checkpointed
before it is read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.operators.joins import lookup_join
from shopweave.workspace import checkpoint


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima, from the start of each group through the current row.

    Rows that tie on ``order_by`` stay in one partition, so the sort key should be nearly unique.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumns(sums | maxima)

    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggregates = partitioned.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )

    # Only one group can span each partition boundary, which bounds the broadcast size.
    with_offsets = lookup_join(
        local_aggregates,
        F.broadcast(_slice_offsets(partitioned, keys, aggregates)),
        ["_slice", *keys],
    )
    combined = {name: F.greatest(name, f"_carry_{name}") for name in maxima}
    for name in sums:
        local_sum = F.col(name)
        offset = F.col(f"_carry_{name}")
        combined[name] = F.coalesce(local_sum + offset, local_sum, offset)
    return with_offsets.withColumns(combined).select(*df.columns, *aggregates)


def _slice_offsets(
    partitioned: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """For each partition that continues a group, aggregate that group's preceding partitions."""
    per_partition = partitioned.groupBy("_slice", *keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        agg.over(preceding_window).alias(f"_carry_{name}")
        for name, agg in aggregates.items()
    ]
    continues_group = (F.row_number().over(group_window) > 1).alias("_continues")
    with_offsets = per_partition.select("_slice", *keys, *offsets, continues_group)
    return with_offsets.filter("_continues").drop("_continues")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global, 1-based row number as the first column.

    The result's partitions are sorted and cover non-overlapping ranges.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per partition. IDs are consecutive within each, so one offset maps them to row numbers.
    sizes = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("rows").over(Window.orderBy("_slice"))
    offsets = sizes.select(
        "_slice", (last_row_number - F.col("last_id")).alias("_shift")
    )
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        (F.col("_id") + F.col("_shift")).alias(output_column), *df.columns
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's median, ignoring nulls and averaging the middle two for an even count.

    ``weight`` names an optional column of frequency weights.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(frequency.alias("_copies"))
    )
    cumulative = with_running_aggregates(
        counts, keys, [value_column], sums={"_through": F.col("_copies")}
    )
    sizes = cumulative.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    middle_values = lookup_join(cumulative, sizes, keys).filter(
        "2 * _through >= _size AND 2 * (_through - _copies) <= _size"
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(value_column) / 2 + F.max(value_column) / 2).alias(output_column)
    )


def with_quantile_bands(
    df: DataFrame, measures: Mapping[str, Column], num_bands: int
) -> DataFrame:
    """Add a quantile band per measure: ``floor(num_bands * w / n) + 1`` if w of n rows are lower.

    Only distinct values are ranked. This gives each band's lower bound, and those few bounds are
    then used to bucket the rows without a shuffle. ``df`` should be materialized.
    """
    measures_df = df.select(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    unpivoted = measures_df.unpivot([], list(measures), "measure", "value")
    counts = unpivoted.groupBy("measure", "value").count()
    cumulative = with_running_aggregates(
        counts, ["measure"], ["value"], sums={"through": F.col("count")}
    )
    band = F.expr(
        f"int({num_bands} * (through - count) DIV {max(df.count(), 1)} + 1) AS band"
    )
    lower_bounds = (
        cumulative.groupBy("measure", band)
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def assign_band(name: str) -> Column:
        measure_bounds = [bound for bound in lower_bounds if bound.measure == name]
        candidate_bands = [
            F.when(measures[name] >= bound.lowest, bound.band)
            for bound in measure_bounds
        ]
        return F.array_max(F.array(F.lit(1), *candidate_bands))

    return df.withColumns({name: assign_band(name) for name in measures})


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    history_time_column: str,
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same keys at or before the row's time.

    Ties go to the greatest values of the remaining history columns, compared in order with nulls
    lowest. Null keys and times never match. Both sides are unioned into one timeline and a running
    maximum forward fills the latest entry, so candidate pairs are never generated.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, history_time_column)
    ]
    entries = (
        history.dropna(subset=[*keys, history_time_column])
        .groupBy(*keys, F.col(history_time_column).alias(time_column))
        .agg(F.max(F.struct(history_time_column, *value_columns)).alias("_entry"))
    )
    # History entries have a null salt (_spread), so they sort before rows with the same time.
    timeline = df.withColumn("_spread", F.xxhash64(*df.columns)).unionByName(
        entries, allowMissingColumns=True
    )
    matched = with_running_aggregates(
        timeline, keys, [time_column, "_spread"], maxima={"_latest": F.col("_entry")}
    )
    return matched.filter("_entry IS NULL").select(*df.columns, "_latest.*")
