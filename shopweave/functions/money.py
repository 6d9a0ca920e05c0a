"""Decimal arithmetic for money, so totals are independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from shopweave.functions.text import as_column


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Multiply quantity by price and round to two decimal places, half away from zero.

    The price is cast to decimal first, so 3 x 0.145 gives 0.44 where doubles would give 0.43.
    Prices too large for a decimal have no cent precision to lose and are multiplied directly.
    """
    units, price = as_column(quantity), as_column(price)
    decimal_totals = [
        F.round(units.cast("decimal(10,0)") * price.try_cast(f"decimal(27,{scale})"), 2)
        for scale in (20, 10)
    ]
    return F.coalesce(
        *(total.cast("double") for total in decimal_totals), units * price
    )


def sum_amounts(amount: Column | str, scale: int = 2) -> Column:
    """Sum amounts with at most ``scale`` decimal places. Empty input gives a zero total.

    The total is a struct of two fields. ``exact`` is a decimal sum. Amounts too large for a double
    to represent cents are summed as doubles in ``huge``, so they cannot overflow the decimal.
    """
    amount = as_column(amount)
    in_decimal_range = F.abs(amount) < 1e15
    decimal_amount = F.when(in_decimal_range, amount).cast(f"decimal(38,{scale})")
    return make_total(
        F.sum(decimal_amount), F.sum(F.when(~in_decimal_range, amount)), empty=0
    )


def sum_totals(total_col: str, window: WindowSpec | None = None) -> Column:
    """Sum a column of total structs over a group or window. Empty input gives null fields."""
    field_sums = [F.sum(f"{total_col}.{field}") for field in ("exact", "huge")]
    return make_total(
        *(field.over(window) if window else field for field in field_sums)
    )


def make_total(
    exact: Column | str, huge: Column | str, empty: int | None = None
) -> Column:
    """Build a total struct from its two fields, replacing null fields with ``empty``."""
    fields = {"exact": exact, "huge": huge}
    return F.struct(
        *(F.coalesce(field, F.lit(empty)).alias(name) for name, field in fields.items())
    )


def to_amount(total: Column | str) -> Column:
    """Convert a total struct to a double with two decimal places, as used in published tables."""
    total = as_column(total)
    return F.round(total["exact"], 2).cast("double") + total["huge"]
