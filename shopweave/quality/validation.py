"""Validation of nested source records before the customer job runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.dates import parse_date, parse_iso_timestamp
from shopweave.functions.text import is_missing
from shopweave.sinks.files import stage

_MAX_POINTS = 2**31 - 1

# Maps each rule name to a field path and a predicate that is true for invalid values.
Rules = Mapping[str, tuple[str, Callable[[Column], Column]]]


def _is_invalid_date(text: Column) -> Column:
    return parse_date(text).isNull()


def _is_null_or_negative(number: Column) -> Column:
    return number.isNull() | (number < 0)


WEB_RULES: Rules = {
    "missing_customer_id": ("customer_id", is_missing),
    "missing_region": ("region", is_missing),
    "bad_signup_date": ("signup_date", _is_invalid_date),
    "missing_txn_id": ("transactions[].txn_id", is_missing),
    "bad_amount": ("transactions[].amount", _is_null_or_negative),
    "bad_timestamp": (
        "transactions[].timestamp",
        lambda text: parse_iso_timestamp(text).isNull(),
    ),
}

ENGAGEMENT_RULES: Rules = {
    "missing_customer_id": ("customer_id", is_missing),
    "bad_points": ("loyalty.points", lambda points: ~points.between(0, _MAX_POINTS)),
    "missing_session_id": ("sessions[].session_id", is_missing),
    "bad_duration": ("sessions[].duration_sec", _is_null_or_negative),
    "bad_session_date": ("sessions[].date", _is_invalid_date),
}


def find_invalid_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Return invalid records, still nested, with violation counts per rule in ``broken_rules``."""

    def count_violations(path: str, is_invalid: Callable[[Column], Column]) -> Column:
        values = F.col(path.replace("[]", "")) if "[]" in path else F.array(path)
        return F.array_size(F.filter(values, is_invalid))

    violation_counts = F.map_from_arrays(
        F.lit(list(rules)),
        F.array(*(count_violations(*rule) for rule in rules.values())),
    )
    failed_rules = F.map_filter(violation_counts, lambda _, count: count > 0)
    return records.withColumn("broken_rules", failed_rules).filter(
        F.size("broken_rules") > 0
    )


def validate(records: DataFrame, rules: Rules, quarantine_dir: str) -> DataFrame:
    """Quarantine invalid records and return one row per record and failed rule."""
    quarantined = stage(find_invalid_records(records, rules), quarantine_dir)
    failed_rules = F.explode("broken_rules").alias("rule", "violations")
    return quarantined.select("record_id", failed_rules).distinct()
