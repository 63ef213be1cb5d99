"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs; the first match wins."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def explode_values(values: Iterable[object]) -> Column:
    """Generate one row per value in a small list of literals."""
    return F.explode(F.lit(list(values)))


def explode_range(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Generate one row per integer from `start` to `stop`, inclusive."""
    return F.explode(F.sequence(start, stop))
