"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopweave.operators.joins import lookup_join


def stratified_sample(
    df: DataFrame,
    stratum: str,
    keys: Sequence[str],
    downsample_factor: int,
    seed: int,
    size_column: str,
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` rows from each stratum of ``n`` rows.

    Selects the rows whose unique ``keys`` have the smallest seeded hash, so the result is
    independent of input order and partitioning. ``n`` is returned in ``size_column``.

    A histogram of the hashes identifies each stratum's cutoff bucket. Lower buckets are selected
    with a filter, and only the cutoff bucket is sorted. The bucket count is roughly the square root
    of the row count, which bounds the rows sorted per task to about the same number. ``df`` is
    scanned more than once and should be materialized.
    """
    bucket_bits = max(1, df.count().bit_length() // 2)
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), *keys)).withColumn(
        "_bucket", F.shiftright("_ticket", 64 - bucket_bits)
    )
    stratum_window = Window.partitionBy(stratum)
    cutoffs = (
        hashed.groupBy(stratum, F.col("_bucket").alias("_cut"))
        .agg(F.count("*").alias("_rows"))
        .withColumn(size_column, F.sum("_rows").over(stratum_window))
        .withColumn(
            "_below",
            F.sum("_rows").over(stratum_window.orderBy("_cut")) - F.col("_rows"),
        )
        .withColumn(
            "_open",
            F.expr(
                f"(`{size_column}` + {downsample_factor - 1}) DIV {downsample_factor} - _below"
            ),
        )
        .filter("_open BETWEEN 1 AND _rows")
        .select(stratum, "_cut", "_open", size_column)
    )
    with_cutoffs = lookup_join(hashed, cutoffs, [stratum], "inner")
    cutoff_sample = (
        with_cutoffs.filter("_bucket = _cut")
        .withColumn(
            "_place", F.row_number().over(stratum_window.orderBy("_ticket", *keys))
        )
        .filter("_place <= _open")
    )
    output_columns = [*df.columns, size_column]
    return (
        with_cutoffs.filter("_bucket < _cut")
        .select(output_columns)
        .union(cutoff_sample.select(output_columns))
    )
