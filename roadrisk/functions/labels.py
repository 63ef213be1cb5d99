"""User-facing display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.columns import ColumnOrName
from roadrisk.functions.numbers import format_fixed_point

UNCLASSIFIED = "unclassified"

# Map marker tooltip template: score, report count and mean severity.
HOTSPOT_LABEL = "Danger: %s | Reports: %s | Avg sev: %s"


def primary_road_class(road_classes: ColumnOrName) -> Column:
    """Return an edge's first road class, or 'unclassified' if it has none."""
    return F.coalesce(F.get(road_classes, 0), F.lit(UNCLASSIFIED))


def hotspot_label(
    score: ColumnOrName, count: ColumnOrName, severity: ColumnOrName
) -> Column:
    """Format the tooltip for a hotspot marker."""
    return F.format_string(
        HOTSPOT_LABEL,
        format_fixed_point(score, 3),
        count,
        format_fixed_point(severity, 2),
    )
