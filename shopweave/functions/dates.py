"""Strict date parsing and UTC calendar arithmetic. Invalid date strings parse to null."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.text import as_column, matches

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return F.when(matches(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as a timestamp."""
    return F.when(
        matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        as_column(text).try_cast("timestamp"),
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    utc_text = F.concat(text, F.lit("Z"))
    return F.when(
        matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        utc_text.try_cast("timestamp"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date_col).cast("string"), 1, len("yyyy-MM"))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for counting calendar months between dates."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def run_stamp(run_time: datetime | None = None) -> datetime:
    """Return the timestamp for a whole run, defaulting to now. Naive values are treated as UTC."""
    timestamp = run_time or datetime.now(timezone.utc)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
