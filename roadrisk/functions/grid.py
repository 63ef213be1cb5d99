"""Square grids in degrees of latitude and longitude.

Cells are always keyed by integer indices, never by their floating-point corners.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.columns import ColumnOrName, as_column

CELLS_PER_ROW = 2**32


def cell_index(coordinate: ColumnOrName, cell_size: float) -> Column:
    """Return the index of the cell containing a coordinate.

    The division uses doubles, so a coordinate exactly on a boundary may land in the lower cell.
    """
    return F.floor(as_column(coordinate) / cell_size)


def cell_lower_bound(index: ColumnOrName, cell_size: float) -> Column:
    """Return a cell's southern or western boundary, rounded to the decimals of `cell_size`."""
    decimals = max(0, -Decimal(repr(cell_size)).as_tuple().exponent)
    return F.round(as_column(index) * float(cell_size), decimals)


def cell_centre(index: ColumnOrName, cell_size: float) -> Column:
    """Return the coordinate of a cell's centre."""
    return (as_column(index) + 0.5) * cell_size


def cell_key(lat_index: ColumnOrName, lon_index: ColumnOrName) -> Column:
    """Pack both cell indices into one integer key that sorts in the same order, but faster."""
    return as_column(lat_index) * CELLS_PER_ROW + as_column(lon_index)


def cell_index_columns(
    cell_size: float, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Return a position's `lat_idx` and `lon_idx` as a mapping for `withColumns`."""
    return {
        "lat_idx": cell_index(lat, cell_size),
        "lon_idx": cell_index(lon, cell_size),
    }


def site_index_columns(cell_size: float) -> dict[str, Column]:
    """Return a report's `fine_lat_idx` and `fine_lon_idx` as a mapping for `withColumns`."""
    return {
        "fine_lat_idx": cell_index("lat", cell_size),
        "fine_lon_idx": cell_index("lon", cell_size),
    }


def cell_centre_columns(cell_size: float) -> dict[str, Column]:
    """Return the centre `lat` and `lon` of cell (`lat_idx`, `lon_idx`) for `withColumns`."""
    return {
        "lat": cell_centre("lat_idx", cell_size),
        "lon": cell_centre("lon_idx", cell_size),
    }
