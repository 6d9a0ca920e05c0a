"""Structured Streaming jobs for retail lines. Each function starts a job and returns its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopweave.functions.dates import format_month, to_utc_date, truncate_to_utc_hour
from shopweave.functions.money import sum_amounts, to_amount
from shopweave.operators.rules import filter_valid_rows
from shopweave.plans.retail.clean import (
    LINE_COLUMNS,
    REJECTION_RULES,
    valid_lines_with_key,
    line_key,
    standardize_lines,
)
from shopweave.sinks.catalog import declare_table, replace_partitions
from shopweave.sinks.ledger import BatchLog
from shopweave.sinks.upsert import KeyedTable
from shopweave.sources import retail_csv
from shopweave.streaming.control import Progress
from shopweave.streaming.repeats import deduplicate_stream


def _clean_stream(raw_df: DataFrame) -> DataFrame:
    """Clean lines and deduplicate them across micro-batches, storing only line keys in state."""
    return standardize_lines(
        deduplicate_stream(valid_lines_with_key(raw_df), ["line_key"])
    ).select(LINE_COLUMNS)


def ingest_csv_lines(
    lines_df: DataFrame, table: str, quarantine_dir: str, config: Progress
) -> list[StreamingQuery]:
    """Append incoming CSV lines to a table partitioned by country and quarantine malformed ones.

    Each micro-batch is parsed once for both outputs and written to its own ``batch`` partition
    within each country, which a replay overwrites. Rows are range-partitioned by country, so the
    file count per batch is roughly the number of countries plus the number of tasks.
    """
    spark = lines_df.sparkSession
    parsed_df = retail_csv.parse_lines(lines_df)
    # Give each malformed line a unique key so that deduplication never drops it.
    dedup_key = F.when(F.isnull("broken_text"), line_key()).otherwise(
        F.expr("binary(uuid())")
    )
    deduplicated_df = deduplicate_stream(
        parsed_df.withColumn("line_key", dedup_key), ["line_key"]
    )

    def transform_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        clean_df = standardize_lines(
            filter_valid_rows(retail_csv.well_formed_lines(batch_df), REJECTION_RULES)
        )
        return clean_df.select(
            *LINE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            malformed_df = retail_csv.malformed_lines(batch_df)
            BatchLog(spark, quarantine_dir).write(f"batch {batch_id}", malformed_df)
            output_df = transform_batch(batch_df, batch_id).repartitionByRange(
                "country", F.hash(*LINE_COLUMNS)
            )
            replace_partitions(output_df, table)
            spark.catalog.refreshTable(table)
        finally:
            batch_df.unpersist()

    declare_table(
        spark, table, transform_batch(parsed_df, 0).schema, ["country", "batch"]
    )
    return [
        config.start("lines", deduplicated_df.writeStream.foreachBatch(write_batch))
    ]


def maintain_hourly_revenue(
    raw_df: DataFrame, table: str, pending_dir: str, config: Progress
) -> list[StreamingQuery]:
    """Continuously upsert revenue per country and hour. Late lines update their event-time hour.

    The table is partitioned by ``month``, and each micro-batch rewrites only the affected months.
    """
    hourly_df = (
        _clean_stream(raw_df)
        .filter("invoice_date IS NOT NULL")
        .groupBy("country", truncate_to_utc_hour("invoice_date").alias("hour_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("quantity") < 0).alias("return_count"),
            to_amount(sum_amounts("total_amount")).alias("net_amount"),
        )
        .withColumn("month", format_month(to_utc_date("hour_start")))
    )
    declare_table(raw_df.sparkSession, table, hourly_df.schema, ["month"])
    key_columns = ["month", "country", "hour_start"]
    target = KeyedTable(
        raw_df.sparkSession,
        table,
        key_columns,
        pending_dir,
        "month",
        cluster_by=["month"],
    )
    writer = hourly_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: target.upsert(updates_df)
    )
    return [config.start("hourly_revenue", writer)]
