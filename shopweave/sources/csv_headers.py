"""Read retail CSV files, resolving columns by name from each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.text import ascii_lower, empty_to_null
from shopweave.operators.joins import lookup_join
from shopweave.operators.projection import select_once
from shopweave.schemas import RETAIL_HEADER, SchemaMismatch
from shopweave.sinks.files import quarantine_rows
from shopweave.sources.retail_csv import parse_lines, extract_raw_fields
from shopweave.sources.text_files import first_lines, read_lines
from shopweave.workspace import materialize

_HEADER_DIFF_COLUMNS = ["moved_columns", "unknown_columns"]


def read_by_header(spark: SparkSession, path: str, report_dir: str) -> DataFrame:
    """Parse files with columns in any order using :func:`~shopweave.sources.retail_csv.parse_lines`.

    Name matching is ASCII case-insensitive, and unknown columns are skipped. Each row includes its
    ``file_path`` and that file's ``moved_columns`` and ``unknown_columns``. Files with either are
    reported in ``report_dir``. A missing or duplicated source column raises ``SchemaMismatch``.
    """
    headers_df = materialize(_with_header_layout(first_lines(spark, path)))
    if (
        mismatch := headers_df.filter("unmatched IS NOT NULL")
        .orderBy("file_path")
        .first()
    ):
        raise SchemaMismatch(
            f"{mismatch.file_path} lacks or repeats the column {mismatch.unmatched}"
        )
    header_diff_df = headers_df.select("file_path", *_HEADER_DIFF_COLUMNS).dropna(
        "all", subset=_HEADER_DIFF_COLUMNS
    )
    quarantine_rows(header_diff_df, report_dir, "files with another header")

    lines_df = read_lines(spark, path, with_path=True)
    records_df = lookup_join(
        lines_df, headers_df.withColumnRenamed("line_text", "header"), ["file_path"]
    )
    records_df = records_df.filter("line_text != '' AND line_text != header")
    metadata_columns = ["file_name", "file_path", *_HEADER_DIFF_COLUMNS]
    fields_df = select_once(
        records_df.withColumnRenamed("line_text", "as_written"),
        [*metadata_columns, "as_written", "places", "width"],
        {"written": extract_raw_fields("as_written")},
    )
    reordered_line = F.concat_ws(
        ",", F.transform("places", lambda pos: F.get("written", pos - 1))
    )
    # Replace lines with the wrong field count with a lone quote so they still parse as malformed.
    normalized_line = F.when(
        F.size("written") == F.col("width"), reordered_line
    ).otherwise('"')
    parsed_df = parse_lines(
        fields_df.withColumn("line_text", normalized_line),
        [*metadata_columns, "as_written"],
    )
    original_line = F.when(F.isnotnull("broken_text"), F.col("as_written"))
    return parsed_df.withColumn("broken_text", original_line).drop("as_written")


def find_reordered_headers(malformed_df: DataFrame) -> DataFrame:
    """Return the files whose malformed lines include a header with reordered source columns."""
    layouts_df = _with_header_layout(
        malformed_df.withColumnRenamed("broken_text", "line_text")
    )
    reordered_df = layouts_df.filter("unmatched IS NULL AND moved_columns IS NOT NULL")
    return reordered_df.select("file_name", *_HEADER_DIFF_COLUMNS)


def _with_header_layout(headers_df: DataFrame) -> DataFrame:
    """Add each header's field count (``width``), source column positions (``places``) and diffs."""
    expected_columns = F.lit(list(RETAIL_HEADER))
    known_names = [name.lower() for name in RETAIL_HEADER]

    def unquote(field: Column) -> Column:
        return F.regexp_replace(field, r'\A"|"\z|"(")', "$1")

    def join_names(names: Column) -> Column:
        return empty_to_null(F.array_join(names, ","))

    def count_occurrences(name: Column) -> Column:
        return F.size(
            F.filter("folded", lambda header_name: header_name == F.lower(name))
        )

    names_df = headers_df.withColumn(
        "names", F.transform(extract_raw_fields("line_text"), unquote)
    )
    positions_df = names_df.withColumn(
        "folded", F.transform("names", ascii_lower)
    ).withColumn(
        "places",
        F.array(
            *(F.array_position("folded", name).cast("int") for name in known_names)
        ),
    )
    return positions_df.select(
        *headers_df.columns,
        "places",
        F.size("names").alias("width"),
        join_names(
            F.filter(expected_columns, lambda name: count_occurrences(name) != 1)
        ).alias("unmatched"),
        join_names(
            F.filter(expected_columns, lambda _, i: F.get("places", i) != i + 1)
        ).alias("moved_columns"),
        join_names(
            F.filter("names", lambda name: ~ascii_lower(name).isin(known_names))
        ).alias("unknown_columns"),
    )
