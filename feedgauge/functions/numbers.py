"""Ratios, rounding and number formatting. Undefined ratios are null, and rounding is half-to-even."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, rint, try_divide

from feedgauge.functions.columns import ColumnOrName, column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer and scale back. Adding zero normalises -0.0 to 0.0."""
    scale = 10**decimals
    return rint(column(value) * scale) / scale + 0.0


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the signed change from `base` to `value` as a fraction of `base`."""
    return safe_divide(column(value) - column(base), base)


def deviation_pct(value: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the signed percentage deviation from the mean, rounded to two decimals."""
    return round_half_even(relative_change(value, mean) * 100, 2)


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide using integer arithmetic, avoiding floating-point error at integer boundaries."""
    return call_function("div", column(numerator), column(denominator))


def format_fixed(value: ColumnOrName) -> Column:
    """Format with exactly two decimals, rounding from the exact binary value: 0.205 gives '0.20'."""
    return _format_number(value, "0.00")


def format_plain(value: ColumnOrName, min_decimals: int = 0) -> Column:
    """Format with up to three decimals and no scientific notation: 1200.0 gives '1200' and 0.25 gives '0.25'."""
    return _format_number(value, "0." + ("0" * min_decimals).ljust(3, "#"))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as an integer percentage: 0.125 gives '12%'."""
    return concat(_format_number(column(fraction) * 100, "0"), lit("%"))


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    return call_function("format_number", column(value), lit(pattern))
