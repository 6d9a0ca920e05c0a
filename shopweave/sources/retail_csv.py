"""Read and parse retail invoice lines from CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.text import empty_to_null, matches
from shopweave.operators.projection import select_once
from shopweave.schemas import RETAIL_HEADER, RETAIL_SOURCE, TEXT, record
from shopweave.sinks.files import read_csv_export

# A field is quoted (with inner quotes doubled), unquoted (no leading quote) or empty.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers, and add a ``fields`` struct of the eight values as strings.

    Empty values become null. ``fields`` itself is null if the line has the wrong field count or
    an unclosed quote.
    """
    line = F.col("line_text")
    names = RETAIL_SOURCE.names
    has_quotes = line.contains('"')
    # Fast path: most lines have no quotes, and splitting is much cheaper than validating and parsing.
    records = lines.filter(~line.isin("", ",".join(RETAIL_HEADER))).withColumn(
        "_parts", F.when(~has_quotes, F.split(line, ","))
    )
    unquoted_fields = [
        empty_to_null(F.col("_parts")[index]).alias(name)
        for index, name in enumerate(names)
    ]
    quoted_fields = F.from_csv(
        line, record(**dict.fromkeys(names, TEXT)).toDDL(), {"escape": '"'}
    )
    fields = F.when(
        F.array_size("_parts") == len(names), F.struct(*unquoted_fields)
    ).when(
        has_quotes & matches(line, ",".join([_FIELD_PATTERN] * len(names))),
        quoted_fields,
    )
    return records.withColumn("fields", fields).drop("_parts")


def extract_raw_fields(line: Column | str) -> Column:
    """Return a line's raw fields, including quotes, or an empty array if quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(rf"\G({_FIELD_PATTERN}),"), 1)
    return F.when(
        matches(terminated_line, f"(?:{_FIELD_PATTERN},)*+"), fields
    ).otherwise(F.array())


def parse_lines(
    lines: DataFrame, passthrough_columns: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Parse data lines into ``passthrough_columns``, the typed source columns and ``broken_text``.

    A line that violates the schema keeps its raw text in ``broken_text`` and has null in every
    source column. Lines are parsed independently, so an unclosed quote cannot corrupt other rows.
    """
    typed_columns = {
        field.name: F.col(f"fields.{field.name}").try_cast(field.dataType)
        for field in RETAIL_SOURCE
    }

    def is_null_or_numeric(name: str, pattern: str) -> Column:
        in_range = F.abs(typed_columns[name].cast("double")) < float("inf")
        return F.isnull(f"fields.{name}") | (
            matches(f"fields.{name}", pattern) & in_range
        )

    matches_schema = (
        F.isnotnull("fields")
        & is_null_or_numeric("quantity", _INTEGER_PATTERN)
        & is_null_or_numeric("price", _DECIMAL_PATTERN)
    )
    validated = split_lines(lines).withColumn("sound", matches_schema.eqNullSafe(True))
    is_valid = F.col("sound")
    output_columns = {
        name: F.when(is_valid, column) for name, column in typed_columns.items()
    }
    output_columns["broken_text"] = F.when(~is_valid, F.col("line_text"))
    return select_once(validated, passthrough_columns, output_columns)


def well_formed_lines(parsed: DataFrame) -> DataFrame:
    """Return the source columns of lines that match the schema."""
    return parsed.filter("broken_text IS NULL").select(RETAIL_SOURCE.names)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name and raw text of lines that do not match the schema."""
    return parsed.filter("broken_text IS NOT NULL").select("file_name", "broken_text")


def read_trusted_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files, failing on any malformed record. Empty fields become null."""
    header_schema = record(
        **{
            header: field.dataType
            for header, field in zip(RETAIL_HEADER, RETAIL_SOURCE)
        }
    )
    return read_csv_export(
        spark, path, header_schema, multiline, keep_empty=False
    ).toDF(*RETAIL_SOURCE.names)
