"""Column expressions for safe numeric parsing, arithmetic and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_EPSILON = 1e-9


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string as a finite double; null for non-numbers, NaN, decimal commas and overflow."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def is_number(value: ColumnOrName) -> Column:
    """Check that a value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]; null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two values, returning 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, truncating towards 0 without converting to floating point."""
    return F.call_function("div", numerator, denominator)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `_EPSILON` of 0 with 0 to remove floating-point rounding error."""
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def to_scaled_integer(value: ColumnOrName, scale_factor: float) -> Column:
    """Scale a value and round it to an integer, so that sums and tie comparisons are exact."""
    return F.floor(as_column(value) * scale_factor + 0.5)


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a value with exactly `decimals` places, rounding half up, regardless of locale."""
    return as_column(value).cast(f"decimal(30, {decimals})").cast("string")
