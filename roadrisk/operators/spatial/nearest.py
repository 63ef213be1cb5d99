"""Exact nearest-neighbour search from points to nodes, with no distance limit."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.sphere import (
    EARTH_RADIUS_M,
    to_cartesian,
    great_circle_m,
    is_valid_position,
)
from roadrisk.operators.dealing import (
    EXPLODED_ROWS_PER_TASK,
    repartition_if_needed,
    estimate_num_tasks,
)
from roadrisk.operators.joins import skewed_join
from roadrisk.operators.spatial import voxels
from roadrisk.operators.spatial.voxels import VOXEL_KEY
from roadrisk.sources.scratch import materialize_to_parquet, store_with

_VOXEL_SIDE_M = 256.0
_MIN_VOXEL_SIDE_M = 1e-6
_LEVEL_SCALE_FACTOR = 16
_MAX_NODES_PER_VOXEL = 1024
_MAX_TOP_LEVEL_BOXES = 256
_NEIGHBOUR_VOXELS = 8

# Distance differences below this tolerance are floating-point error and are treated as ties.
_DISTANCE_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class _IndexLevel:
    """One level of the spatial index.

    Attributes:
        side: voxel side length in metres.
        boxes: bounding box of each occupied voxel.
        nodes: nodes in the leaf voxels at this level.
        crowded: voxels that exceed the node limit and are subdivided at the next level.
    """

    side: float
    boxes: DataFrame
    nodes: DataFrame | None = None
    crowded: DataFrame | None = None


class NodeIndex:
    """Reusable voxel-based spatial index for snapping points to their nearest nodes.

    Only voxels that exceed `nodes_per_voxel` are subdivided. If `group_columns` is given, a point
    is matched only to nodes with the same values in those columns.
    """

    def __init__(
        self,
        nodes: DataFrame,
        group_columns: Sequence[str] = (),
        nodes_per_voxel: int = _MAX_NODES_PER_VOXEL,
    ) -> None:
        self._within = list(group_columns)
        self._key = [*group_columns, *VOXEL_KEY]
        # Deduplicate nodes by position, since ties always resolve to the lowest node ID.
        unique_nodes = nodes.groupBy(*group_columns, "lat", "lon").agg(
            F.min("node_id").alias("node_id")
        )
        cartesian_nodes = materialize_to_parquet(
            unique_nodes.withColumn("node", to_cartesian()).withColumnsRenamed(
                {"lat": "node_lat", "lon": "node_lon"}
            )
        )
        level_nodes = cartesian_nodes.withColumns(
            dict.fromkeys(["low", "high"], F.col("node"))
        )
        sides = _get_level_sides(side := _VOXEL_SIDE_M)
        voxel_count_exprs = [
            F.approx_count_distinct(
                F.xxhash64(*voxels.voxel_indices("node", level_side).values())
            )
            for level_side in sides
        ]
        boxes, (max_node_count, *voxel_counts) = store_with(
            self._boxes(level_nodes, side), F.array(F.max("parts"), *voxel_count_exprs)
        )
        # Stop adding coarser levels once a level has at most _MAX_TOP_LEVEL_BOXES boxes.
        self._upper_sides = sides[
            1 : 1 + sum(count > _MAX_TOP_LEVEL_BOXES for count in voxel_counts)
        ]
        self._levels = []
        level_nodes = level_nodes.withColumns(voxels.voxel_indices("node", side))
        while (max_node_count or 0) > nodes_per_voxel and side >= _MIN_VOXEL_SIDE_M:
            dense_voxels = boxes.filter(F.col("parts") > nodes_per_voxel)
            dense_voxels = dense_voxels.withColumns(voxels.voxel_indices("node", side))
            dense_voxels = materialize_to_parquet(
                dense_voxels.select(*self._key, "low", "high")
            )
            leaf_nodes = skewed_join(level_nodes, dense_voxels, self._key, "left_anti")
            self._levels.append(_IndexLevel(side, boxes, leaf_nodes, dense_voxels))
            side /= _LEVEL_SCALE_FACTOR
            level_nodes = skewed_join(level_nodes, dense_voxels, self._key, "left_semi")
            level_nodes = materialize_to_parquet(
                level_nodes.withColumns(voxels.voxel_indices("node", side))
            )
            boxes, max_node_count = store_with(
                self._boxes(level_nodes, side), F.max("parts")
            )
        self._levels.append(_IndexLevel(side, boxes, level_nodes))

    def snap(
        self, points: DataFrame, rows_per_task: int = EXPLODED_ROWS_PER_TASK
    ) -> DataFrame:
        """Add the `node_id` nearest to each row's `lat` and `lon`, and its `distance_m`.

        Ties resolve to the lowest ID. Both columns are null if the position is invalid or there is
        no node. Most points are matched within their eight neighbouring voxels; the rest fall back
        to a bounding-box tree search. Each distinct position is looked up once.
        """
        position_key = [*self._within, "lat", "lon"]
        query_points = (
            points.filter(is_valid_position()).select(position_key).distinct()
        )
        num_tasks = estimate_num_tasks(points, F.lit(_NEIGHBOUR_VOXELS), rows_per_task)
        query_points = repartition_if_needed(
            query_points.withColumn("point", to_cartesian()), num_tasks
        )
        level = self._levels[0]
        radius = level.side / 2
        nearby_voxels = voxels.explode_nearby_voxels(
            query_points, "point", radius, level.side
        )
        if level.crowded is not None:
            dense_matches = nearby_voxels.join(level.crowded, self._key).filter(
                _distance_to_box() <= radius
            )
            nearby_voxels = nearby_voxels.join(
                dense_matches.select(position_key), position_key, "left_anti"
            )
        # Force a sort-merge join: Spark estimates the exploded `nearby_voxels` to be no larger
        # than `query_points` and would otherwise broadcast it.
        candidates = nearby_voxels.join(level.nodes.hint("merge"), self._key)
        candidates = candidates.filter(_distance_to_node() <= radius)
        is_matched = F.isnotnull("node_id")
        nearest, unmatched_count = store_with(
            self._closest(
                candidates.unionByName(query_points, allowMissingColumns=True)
            ),
            F.count_if(~is_matched),
        )
        if unmatched_count:
            fallback_matches = self._descend(
                nearest.filter(~is_matched).select(query_points.columns)
            )
            nearest = nearest.filter(is_matched).unionByName(fallback_matches)
        distance_m = great_circle_m("lat", "lon", "node_lat", "node_lon").alias(
            "distance_m"
        )
        return points.join(
            nearest.select(*position_key, "node_id", distance_m), position_key, "left"
        )

    def _descend(self, query_points: DataFrame) -> DataFrame:
        """Find nearest nodes by branch and bound, pruning boxes beyond the nearest known node."""
        # With the Earth's diameter as the side length, the eight root voxels are its octants.
        parent_side = 2 * EARTH_RADIUS_M
        frontier = query_points
        for index_column in VOXEL_KEY:
            frontier = frontier.withColumn(
                index_column, F.expr("explode(array(-1L, 0L))")
            )
        point_window = Window.partitionBy(*self._within, "lat", "lon")
        upper_bound = F.min(_distance_to_node()).over(point_window)
        upper_levels = [
            _IndexLevel(s, self._boxes(self._levels[0].boxes, s))
            for s in self._upper_sides
        ]
        candidates = []
        for level in [*reversed(upper_levels), *self._levels]:
            boxes = level.boxes.withColumns(voxels.voxel_indices("node", parent_side))
            frontier = (
                frontier.join(boxes, self._key)
                .withColumn("known", upper_bound)
                .filter(_distance_to_box() <= F.col("known") + _DISTANCE_TOLERANCE_M)
                .withColumns(voxels.voxel_indices("node", level.side))
                .select(*query_points.columns, *VOXEL_KEY)
            )
            if level.crowded is not None:
                frontier = materialize_to_parquet(frontier)
            if level.nodes is not None:
                candidates.append(frontier.join(level.nodes, self._key))
            parent_side = level.side
        return self._closest(reduce(DataFrame.unionByName, candidates))

    def _boxes(self, boxes: DataFrame, side: float) -> DataFrame:
        """Merge bounding boxes by voxel, keeping one node each as a distance upper bound."""
        return (
            boxes.withColumns(voxels.voxel_indices("node", side))
            .groupBy(self._key)
            .agg(
                *voxels.bounding_box_aggregates("low", "high"),
                voxels.min_point_by("node", "node_id").alias("node"),
                F.min("node_id").alias("node_id"),
                F.count("*").alias("parts"),
            )
            .drop(*VOXEL_KEY)
        )

    def _closest(self, candidates: DataFrame) -> DataFrame:
        distance = F.rint(_distance_to_node() / _DISTANCE_TOLERANCE_M)
        sort_key = F.struct(distance, "node_id", "node_lat", "node_lon")
        point_key = [*self._within, "lat", "lon", "point"]
        return (
            candidates.groupBy(point_key)
            .agg(F.min(F.when(F.isnotnull("node_id"), sort_key)).alias("best"))
            .select(*point_key, "best.node_id", "best.node_lat", "best.node_lon")
        )


def _distance_to_node() -> Column:
    return voxels.distance("point", "node")


def _distance_to_box() -> Column:
    return voxels.box_distance(("point", "point"), ("low", "high"))


def _get_level_sides(side: float) -> list[float]:
    num_levels = math.ceil(math.log(EARTH_RADIUS_M / side, _LEVEL_SCALE_FACTOR))
    return [side * _LEVEL_SCALE_FACTOR**level for level in range(num_levels)]
