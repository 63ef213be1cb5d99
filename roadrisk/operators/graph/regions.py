"""Partition a road graph into overlapping regions of bounded size.

A region is a square tile plus a margin of a quarter of its side length. Every node has a home
region that contains all of its edges. The margin lets most searches finish in their origin's home
region, and keeps routes along a tile boundary from alternating between two regions.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadrisk.functions.grid import cell_index
from roadrisk.operators.dealing import EXPLODED_ROWS_PER_TASK, repartition_if_needed
from roadrisk.operators.graph.kernels.packing import pack_arcs, unpack_arcs
from roadrisk.operators.joins import balanced_join, skewed_join
from roadrisk.sources.scratch import create_empty_df, materialize_to_parquet, store_with

# Tiles are 2**level grid cells wide.
_MIN_LEVEL = 2
_MAX_LEVEL = 11

_LANES_PER_TASK = 4
_MAX_TASKS = 50_000

# A task buffers all of its output until the shuffle write completes, so arcs are packed as they
# are read and replicated in batches.
_COPIES_PER_BATCH = 32

# Broadcast the lane counts for up to this many regions to avoid shuffling arcs for the join.
_MAX_BROADCAST_REGIONS = 100_000

# Storage buckets per full region, so that partition pruning skips most arcs a pass does not need.
_BUCKETS_PER_REGION = 16
_MAX_BUCKETS = 8192

# Each task sorts all the arcs it writes, so assign it only a few buckets.
_BUCKETS_PER_TASK = 4

_WEIGHTED_REGION_KEY = ["region", "objective"]
_GROUP_KEY = [*_WEIGHTED_REGION_KEY, "lane"]
_DEMAND_COLUMNS = [*_WEIGHTED_REGION_KEY, "lanes"]


@dataclass(frozen=True)
class Tiling:
    """Per-task workload limits. They affect speed and memory use but never change exact results.

    A lane is a group of searches that share one replica of a region's edges.

    Attributes:
        max_edges: approximate maximum number of edges per region.
        grid_bits: resolution of the grid that tiles are built on; 2**grid_bits cells span the
            equator.
        searches_per_lane: target number of searches per lane.
        rows_per_lane: approximate maximum number of labels and targets per lane.
        paths_per_lane: approximate maximum number of partial paths a detour search adds per pass.
        labels_per_task: approximate maximum number of labels a task merges between passes.
        rows_per_task: approximate maximum number of arcs, legs or route nodes per task outside
            the search passes.
    """

    max_edges: int = 200_000
    grid_bits: int = 16
    searches_per_lane: int = 512
    rows_per_lane: int = 100_000
    paths_per_lane: int = 1_000_000
    labels_per_task: int = 500_000
    rows_per_task: int = EXPLODED_ROWS_PER_TASK

    def __post_init__(self) -> None:
        if not _MAX_LEVEL < self.grid_bits < 32:
            raise ValueError(f"grid_bits must be from {_MAX_LEVEL + 1} to 31")


DEFAULT_TILING = Tiling()


@dataclass(frozen=True)
class Regions:
    """A graph partitioned into regions.

    Attributes:
        arcs: each edge in both directions, from `node_id` to `other_id`, replicated to every
            `region` that covers the `cell` of `node_id`. `backward` marks the reverse direction,
            and `exits` is true if the region does not contain all edges of `other_id`. Storage is
            partitioned by `bucket`.
        members: one row per `node_id` and `region` containing it; `is_home` marks home regions.
        is_cut: whether any arc has `exits` set.
    """

    ARC_COLUMNS: ClassVar = (*_DEMAND_COLUMNS, "cell", "node_id", "other_id", "exits")

    arcs: DataFrame
    members: DataFrame
    tiling: Tiling
    is_cut: bool

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        attributes: Sequence[str] = (),
        tiling: Tiling = DEFAULT_TILING,
    ) -> "Regions":
        """Partition edges by their endpoint coordinates. `edges` is scanned up to four times."""
        arcs = _build_arcs(edges, attributes, tiling)
        # Shard by hash any minimum-size tile that is still too large, such as one around a hub.
        shard = F.expr("pmod(xxhash64(node_id, other_id), shards)")
        edge_count = edges.count()
        num_tasks = math.ceil(2 * edge_count / tiling.rows_per_task)
        cell_regions = _find_covering_regions(arcs, tiling, num_tasks)
        cell_regions = (
            materialize_to_parquet(cell_regions) if num_tasks > 1 else cell_regions
        )
        num_buckets = min(
            1 + _BUCKETS_PER_REGION * edge_count // tiling.max_edges, _MAX_BUCKETS
        )
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        arcs = materialize_to_parquet(
            balanced_join(
                arcs, cell_regions, ["row", "column"], num_tasks, tiling.rows_per_task
            ).select(
                F.xxhash64("tile", shard).alias("region"),
                F.pmod(F.xxhash64("tile", shard), num_buckets).alias("bucket"),
                F.expr("(row << 32) + column AS cell"),
                "node_id",
                "other_id",
                "backward",
                "is_home",
                F.expr(
                    "shards > 1 OR other_row NOT BETWEEN south AND north"
                    " OR other_column NOT BETWEEN west AND east"
                ).alias("exits"),
                *attributes,
            ),
            folders_by="bucket",
            tasks=max(min(parallelism, num_buckets), num_buckets // _BUCKETS_PER_TASK),
        )
        endpoints_sql = "stack(2, node_id, is_home, if(exits, other_id, null), false) AS (node_id, is_home)"
        members = (
            arcs.selectExpr("region", "bucket", "exits", endpoints_sql)
            .filter(F.isnotnull("node_id"))
            .groupBy("node_id", "region", "bucket")
            .agg(
                F.bool_or("is_home").alias("is_home"),
                F.bool_or("exits").alias("at_rim"),
            )
        )
        members, boundary_count = store_with(members, F.count_if("at_rim"))
        return cls(arcs, members.drop("at_rim"), tiling, boundary_count > 0)

    def flag(self, nodes: DataFrame, name: str) -> "Regions":
        """Add a boolean column `name` marking arcs that lead to `nodes`, which must be distinct."""
        flags = nodes.select(
            F.col("node_id").alias("other_id"), F.lit(True).alias(name)
        )
        return replace(
            self, arcs=self.arcs.join(flags, "other_id", "left").fillna(False, [name])
        )

    def visit(
        self,
        search_rows: DataFrame,
        add_weights: Callable[[DataFrame], DataFrame],
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
        splittable_sql: str,
    ) -> tuple[DataFrame, int]:
        """Cogroup batches of a few hundred searches with one region's arcs and apply `kernel`.

        `search_rows` must have `objective`, `search` and `node_id` columns. Seed rows (`starts`)
        start a search in their node's home region, and `landmark` rows are replicated to every
        region containing their node. A heavily loaded region is split into lanes, each with its
        own replica of the arcs, which `add_weights` prepares for the lane's `objective`.
        If a search has too many rows matching the predicate `splittable_sql`, those rows are
        distributed across several lanes and its other rows are replicated to each of them.

        Returns the materialized kernel output and the number of its rows with `exits` set.
        """
        search_key = F.when(
            F.col("starts"), F.xxhash64(*_WEIGHTED_REGION_KEY, "search")
        )
        search_count = F.approx_count_distinct(search_key)
        assigned, (
            num_searches,
            num_regions,
            buckets_json,
            num_splittable_rows,
            num_rows,
        ) = store_with(
            skewed_join(search_rows, self.members, ["node_id"])
            .withColumn("starts", F.expr("starts AND is_home"))
            .filter("starts OR landmark"),
            F.struct(
                search_count,
                F.approx_count_distinct("region"),
                F.to_json(F.collect_set(F.when(F.col("starts"), F.col("bucket")))),
                F.count_if(F.expr(splittable_sql)),
                F.count("*"),
            ),
        )
        if not num_searches:
            return (
                create_empty_df(search_rows.sparkSession, from_arrow_schema(schema)),
                0,
            )
        assigned = assigned.withColumn("part", F.lit(0))
        if num_splittable_rows > self.tiling.rows_per_lane:
            assigned = _split_searches(
                assigned, splittable_sql, self.tiling.rows_per_lane
            )
        required_lanes = F.greatest(
            search_count / self.tiling.searches_per_lane,
            F.count("*") / self.tiling.rows_per_lane,
        )
        lane_counts = (
            assigned.groupBy(_WEIGHTED_REGION_KEY)
            .agg(
                F.least(
                    F.ceil(required_lanes), search_count * (F.max("part") + 1)
                ).alias("lanes")
            )
            .filter("lanes > 0")
        )
        lane_rows = skewed_join(assigned, lane_counts, _WEIGHTED_REGION_KEY).withColumn(
            "lane", F.expr("(pmod(xxhash64(search), lanes) + part) % lanes")
        )
        extra_lanes = max(
            num_searches // self.tiling.searches_per_lane,
            num_rows // self.tiling.rows_per_lane,
        )
        arcs = self.arcs.filter(F.col("bucket").isin(json.loads(buckets_json)))
        lane_lookup = (
            F.broadcast(lane_counts)
            if num_regions <= _MAX_BROADCAST_REGIONS
            else lane_counts
        )
        replicas = _replicate_packed_arcs(
            add_weights(arcs.join(lane_lookup, "region")), num_regions, extra_lanes
        )

        def apply_kernel(labels: pa.Table, packed_arcs: pa.Table) -> pa.Table:
            if not packed_arcs.num_rows:
                return schema.empty_table()
            return kernel(labels, unpack_arcs(packed_arcs))

        # Both sides derive from `lane_counts`; `toDF` re-aliases their columns so that `cogroup`
        # can tell them apart.
        left, right = (
            _repartition_groups(
                df.toDF(*df.columns), _GROUP_KEY, num_regions + extra_lanes
            ).groupBy(_GROUP_KEY)
            for df in (lane_rows, replicas)
        )
        result = left.cogroup(right).applyInArrow(
            apply_kernel, from_arrow_schema(schema)
        )
        return store_with(result, F.count_if("exits"))


def _repartition_groups(
    df: DataFrame, key: Sequence[str], num_groups: int
) -> DataFrame:
    """Repartition to a few groups per task.

    Groups are compute-heavy for their size, so AQE must not coalesce the partitions by size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, min(num_groups // _LANES_PER_TASK, _MAX_TASKS)), *key
    )


def _replicate_packed_arcs(
    arcs: DataFrame, num_regions: int, extra_lanes: int
) -> DataFrame:
    """Pack each weighted region's arcs into a few `arcs` blobs and replicate them per `lane`."""
    packed = arcs.mapInArrow(
        partial(pack_arcs, shared=_DEMAND_COLUMNS),
        "region long, objective string, lanes long, arcs binary",
    ).selectExpr(
        "*", f"explode(sequence(0L, lanes - 1, {_COPIES_PER_BATCH}L)) AS first"
    )
    if extra_batches := extra_lanes // _COPIES_PER_BATCH:
        packed = _repartition_groups(
            packed, [*_WEIGHTED_REGION_KEY, "first"], num_regions + extra_batches
        )
    lane_range_sql = f"sequence(first, least(first + {_COPIES_PER_BATCH}, lanes) - 1)"
    return packed.selectExpr(
        *_WEIGHTED_REGION_KEY, f"explode({lane_range_sql}) AS lane", "arcs"
    )


def _split_searches(
    df: DataFrame, splittable_sql: str, rows_per_part: int
) -> DataFrame:
    """Salt large searches: hash splittable rows to one `part` and replicate the rest to all."""
    search_key = [*_WEIGHTED_REGION_KEY, "search"]
    num_parts = F.ceil(F.count_if(F.expr(splittable_sql)) / rows_per_part).alias(
        "parts"
    )
    large_searches = df.groupBy(search_key).agg(num_parts).filter("parts > 1")
    part_ids_sql = f"if({splittable_sql}, array(pmod(xxhash64(node_id), parts)), sequence(0, parts - 1))"
    df = skewed_join(df, large_searches, search_key, "left").fillna(1, ["parts"])
    return df.withColumn("part", F.explode(F.expr(part_ids_sql)))


def _build_arcs(
    edges: DataFrame, attributes: Sequence[str], tiling: Tiling
) -> DataFrame:
    grid_width = 2**tiling.grid_bits
    cell_columns = {
        f"{endpoint}_{index}": cell_index(f"{endpoint}_{axis}", 360 / grid_width)
        for endpoint in "uv"
        for index, axis in (("row", "lat"), ("column", "lon"))
    }
    both_directions_sql = """
        stack(2, false, edge_u, u_row, u_column, edge_v, v_row, v_column,
                 true, edge_v, v_row, v_column, edge_u, u_row, u_column)
        AS (backward, node_id, row, column, other_id, other_row, other_column)"""
    arcs = (
        edges.filter("edge_u <> edge_v")
        .withColumns(cell_columns)
        .selectExpr(both_directions_sql, *attributes)
    )
    # Locate the other endpoint by its shortest signed offset, which may cross the antimeridian.
    offset_sql = f"pmod(other_column - column + {grid_width // 2}, {grid_width}) - {grid_width // 2}"
    return arcs.withColumn("other_column", F.expr(f"column + {offset_sql}"))


def _find_covering_regions(
    arcs: DataFrame, tiling: Tiling, num_tasks: int
) -> DataFrame:
    """Return the bounds of the regions that cover each non-empty grid cell.

    A cell's home is the smallest tile with no outgoing edges, which keeps an isolated town in one
    region. The fallback is the largest tile containing the cell that is within the size limit.
    Each cell explodes into dozens of nearly identical rows, one per candidate tile, so the work is
    explicitly repartitioned across `num_tasks` tasks.
    """
    cells = arcs.groupBy("row", "column").agg(
        F.count("*").alias("arcs"),
        F.min("other_row").alias("southmost"),
        F.max("other_row").alias("northmost"),
        F.min("other_column").alias("westmost"),
        F.max("other_column").alias("eastmost"),
    )
    tiles = (
        repartition_if_needed(cells, num_tasks)
        .selectExpr("*", f"explode(sequence({_MIN_LEVEL}, {_MAX_LEVEL})) AS level")
        .selectExpr("*", "1L << level AS side", "1L << (level - 2) AS margin")
    )
    for index, low, high in (("row", "south", "north"), ("column", "west", "east")):
        first, last = (f"({index} {sign} margin) >> level" for sign in "-+")
        tiles = tiles.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS tile_{index}"
        )
        tiles = tiles.selectExpr(
            "*",
            f"tile_{index} * side - margin AS {low}",
            f"(tile_{index} + 1) * side + margin - 1 AS {high}",
        )

    wrapped_column_sql = f"pmod(tile_column, {2**tiling.grid_bits} >> level)"
    # Encode each tile as a single id that sorts by level first.
    tile_id = F.expr(f"(bigint(level) << 58) + (tile_row << 29) + {wrapped_column_sql}")
    tile = F.col("tile")
    tile_window = Window.partitionBy(tile)
    cell_window = Window.partitionBy("row", "column")
    in_bounds_sql = "southmost >= south AND northmost <= north AND westmost >= west AND eastmost <= east"
    within_limit = F.col("shards") == 1
    contains_cell = F.expr("tile_row = row >> level AND tile_column = column >> level")
    home_tile = F.coalesce(
        F.min(F.when(within_limit & F.col("closed"), tile)).over(cell_window),
        F.max(F.when(within_limit & contains_cell, tile)).over(cell_window),
        F.min(F.when(contains_cell, tile)).over(cell_window),
    )
    tile_stats = {
        "shards": F.ceil(F.sum("arcs").over(tile_window) / (2 * tiling.max_edges)),
        "closed": F.bool_and(F.expr(in_bounds_sql)).over(tile_window),
    }
    # Window partitions are bounded: rows are grid cells, not edges, and cells per tile are fixed.
    return (
        tiles.withColumn("tile", tile_id)
        .transform(repartition_if_needed, num_tasks, "tile")
        .withColumns(tile_stats)
        .transform(repartition_if_needed, num_tasks, "row", "column")
        .withColumn("is_home", tile == home_tile)
        .transform(repartition_if_needed, num_tasks, "tile")
        .withColumn("in_use", F.bool_or("is_home").over(tile_window))
        .filter("in_use")
        .select(
            "row",
            "column",
            "tile",
            "south",
            "north",
            "west",
            "east",
            "shards",
            "is_home",
        )
    )
