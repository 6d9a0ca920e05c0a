"""Row count reconciliation and profiling between the retail source and the cleaned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.profile import column_summary
from shopweave.operators.rules import first_failed_rule
from shopweave.plans.retail.clean import (
    REJECTION_RULES,
    UNKNOWN_CUSTOMER,
    clean_lines,
    merge_duplicates,
    select_source_columns,
    standardize_lines,
)
from shopweave.sinks.files import stage

log = logging.getLogger(__name__)


def reconciliation_report(raw: DataFrame) -> DataFrame:
    """Return one row per reconciliation measure, computed in one shuffle using the job's rules.

    'duplicate', the rejection rules and 'clean' add up to 'read'. The remaining measures count
    clean rows with a missing customer, date or country.
    """
    lines = select_source_columns(raw)
    deduped = merge_duplicates(
        lines.withColumn("copies", F.lit(1)),
        lambda df: df.groupBy(lines.columns).agg(F.sum("copies").alias("copies")),
    )
    flagged = standardize_lines(
        deduped.withColumn("rule", first_failed_rule(REJECTION_RULES))
    )
    is_valid = F.isnull("rule")
    rows_read = F.zeroifnull(F.sum("copies"))
    measures = {
        "read": rows_read,
        "duplicate": rows_read - F.count("*"),
        **{rule: F.count_if(F.col("rule") == rule) for rule in REJECTION_RULES},
        "clean": F.count_if(is_valid),
        "unknown_customer": F.count_if(
            is_valid & (F.col("customer_id") == UNKNOWN_CUSTOMER)
        ),
        "no_date": F.count_if(is_valid & F.isnull("invoice_date")),
        "no_country": F.count_if(is_valid & F.isnull("country")),
    }
    totals = flagged.agg(*(expr.alias(name) for name, expr in measures.items()))
    return totals.unpivot([], list(measures), "measure", "row_count")


def schema_preview(
    raw: DataFrame, preview_dir: str, preview_rows: int = 10
) -> DataFrame:
    """Summarize the columns at the 'raw' and 'clean' stages and save preview rows for each.

    Preview rows are written to a directory named after the stage and logged without truncation.
    """
    summaries = []
    for stage_name, df in (
        ("raw", select_source_columns(raw)),
        ("clean", clean_lines(raw)),
    ):
        preview = stage(df.limit(preview_rows), f"{preview_dir}/{stage_name}")
        log.info("%s lines:\n%s", stage_name, "\n".join(map(str, preview.collect())))
        summaries.append(
            column_summary(df).select(F.lit(stage_name).alias("stage"), "*")
        )
    return summaries[0].union(summaries[1])
