"""Voxel and bounding-box helpers for Earth-centred Cartesian points (structs of `x`, `y`, `z`).

Unlike latitude/longitude cells, voxels have a uniform size and no antimeridian discontinuity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
VOXEL_KEY = ["voxel_x", "voxel_y", "voxel_z"]


def voxel_indices(point: str, side: float) -> dict[str, Column]:
    """Return the index columns of the voxel containing `point`, for use with `withColumns`."""
    return {
        key: F.expr(f"floor({point}.{axis} / {side!r}D)")
        for key, axis in zip(VOXEL_KEY, AXES)
    }


def explode_nearby_voxels(
    df: DataFrame, point: str, radius: float, side: float
) -> DataFrame:
    """Explode each row into one row per voxel within `radius` of its point along every axis."""
    for key, axis in zip(VOXEL_KEY, AXES):
        first, last = (
            f"floor(({point}.{axis} {sign} {radius!r}D) / {side!r}D)" for sign in "-+"
        )
        df = df.withColumn(key, F.expr(f"explode(sequence({first}, {last}))"))
    return df


def bounding_box_aggregates(low: str, high: str) -> list[Column]:
    """Return aggregates for the `low` and `high` corners of a box enclosing boxes or points."""

    def aggregate_corner(agg_func: str, point: str) -> Column:
        return F.struct(
            *[F.expr(f"{agg_func}({point}.{axis}) AS {axis}") for axis in AXES]
        )

    return [
        aggregate_corner("min", low).alias("low"),
        aggregate_corner("max", high).alias("high"),
    ]


def min_point_by(point: str, unique_key: str) -> Column:
    """Return an aggregate that selects `point` from the row with the smallest `unique_key`."""
    return F.struct(
        *[F.expr(f"min_by({point}.{axis}, {unique_key}) AS {axis}") for axis in AXES]
    )


def distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm([f"({a}.{axis} - {b}.{axis})" for axis in AXES])


def box_distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Return the minimum distance between two boxes, each given as (low, high) corners."""
    (low_a, high_a), (low_b, high_b) = a, b
    return _euclidean_norm(
        [
            f"greatest({low_a}.{i} - {high_b}.{i}, {low_b}.{i} - {high_a}.{i}, 0D)"
            for i in AXES
        ]
    )


def _euclidean_norm(deltas: list[str]) -> Column:
    return F.sqrt(F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))
