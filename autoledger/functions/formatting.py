"""Display text for the dashboard: short currency, grouped integers, month names.

All rounding is half to even on exact decimals. Rounding to a power of ten with
``bround(x, -k)`` before dividing keeps the arithmetic exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EXACT = DecimalType(38, 10)


def _dec(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(_EXACT)


def _scaled(x: Column, power: int, decimals: int) -> Column:
    """x / 10**power rounded half-even to ``decimals`` places, as plain text without grouping."""
    rounded = F.bround(x, decimals - power)
    shifted = rounded / F.lit(10**power).cast(DecimalType(19, 0))
    return shifted.cast(DecimalType(38, decimals)).cast("string")


def currency_text(col: Column | str) -> Column:
    """Short currency text: ``$0`` for NULL or 0, then ``$1.50B``, ``$1.12M``, ``$2k``, else ``$1,234``.

    The unit is chosen on the unrounded value, so 999999 reads ``$1000k``;
    negatives always take the last, fully written form.
    """
    x = _dec(col)
    return (
        F.when(x.isNull() | (x == 0), F.lit("$0"))
        .when(x >= 1_000_000_000, F.concat(F.lit("$"), _scaled(x, 9, 2), F.lit("B")))
        .when(x >= 1_000_000, F.concat(F.lit("$"), _scaled(x, 6, 2), F.lit("M")))
        .when(x >= 1_000, F.concat(F.lit("$"), _scaled(x, 3, 0), F.lit("k")))
        .otherwise(F.concat(F.lit("$"), F.format_number(F.bround(x, 0), 0)))
    )


def whole_dollar_text(col: Column | str) -> Column:
    """``$`` and the amount rounded half-even to whole dollars with comma grouping (``$1,234,568``)."""
    return F.concat(F.lit("$"), F.format_number(F.bround(_dec(col), 0), 0))


def thousands_text(col: Column | str) -> Column:
    """An integer count with comma thousands separators (``12,345``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)


def one_decimal_text(col: Column | str) -> Column:
    """The value rounded half-even to one decimal, as text with exactly one decimal and no grouping."""
    return F.bround(_dec(col), 1).cast(DecimalType(38, 1)).cast("string")


def month_label(col: Column | str) -> Column:
    """Full English month name and four-digit year (``April 2018``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM yyyy")
