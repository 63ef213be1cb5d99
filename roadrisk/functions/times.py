"""Strict parsers for report and portal timestamps. All are UTC, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.columns import ColumnOrName, as_column

# Reports use yyyy-MM-dd HH:mm:ss; portals use a T separator and optional fractional seconds.
_REPORT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PORTAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def _parse_timestamp_ntz(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_report_time(text: ColumnOrName = "timestamp") -> Column:
    """Parse a report timestamp; null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(_REPORT_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def report_day(text: ColumnOrName = "timestamp") -> Column:
    """Extract the date from a report timestamp; null if it cannot be parsed."""
    return _parse_timestamp_ntz(text, _REPORT_TIME_PATTERN).cast("date")


def report_year(text: ColumnOrName = "timestamp") -> Column:
    """Extract the calendar year from a report timestamp; null if it cannot be parsed."""
    return F.year(report_day(text))


def parse_portal_time(text: ColumnOrName) -> Column:
    """Parse a portal request's creation timestamp; null for other formats and invalid dates."""
    return _parse_timestamp_ntz(text, _PORTAL_TIME_PATTERN)


def format_report_time(text: ColumnOrName) -> Column:
    """Convert a portal timestamp to the report format, truncating fractional seconds."""
    formatted = F.translate(F.substring(text, 1, 19), "T", " ")
    return F.when(parse_portal_time(text).isNotNull(), formatted)
