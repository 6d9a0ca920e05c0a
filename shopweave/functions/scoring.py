"""Business metrics for curated customer rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.text import as_column

# A transaction above this amount is high value, regardless of currency or status.
HIGH_VALUE_AMOUNT = 5000
# A customer whose score exceeds this threshold counts as engaged.
ENGAGED_SCORE = 20


def is_high_value(amount: Column | str, threshold: float = HIGH_VALUE_AMOUNT) -> Column:
    """Return whether the amount exceeds the threshold; false for a null amount."""
    return F.coalesce(as_column(amount) > threshold, F.lit(False))


def engagement_score(
    seconds: Column | str, page_views: Column | str, page_list_count: Column | str
) -> Column:
    """Compute minutes spent * (average pages per session + 1); null if there are no page lists.

    The score is a ratio of integers, rounded to two decimal places, half away from zero.
    Rounding uses integer division because floating-point error can push a tie either way.
    """
    seconds, page_views, page_list_count = map(
        as_column, (seconds, page_views, page_list_count)
    )
    integer_type = "decimal(38,0)"
    numerator = (
        F.abs(seconds.cast(integer_type))
        * (page_views + page_list_count).cast(integer_type)
        * 100
    )
    divisor = (page_list_count * 60).cast(integer_type)
    biased_numerator = numerator + (page_list_count * 30).cast(integer_type)
    magnitude = ((biased_numerator - biased_numerator % divisor) / divisor / 100).cast(
        "double"
    )
    return F.when(page_list_count > 0, F.signum(seconds) * magnitude + 0.0)
