"""A road network that is preprocessed once and reused for batch routing queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.columns import explode_values
from roadrisk.functions.numbers import to_scaled_integer
from roadrisk.operators.dealing import repartition_if_needed, estimate_num_tasks
from roadrisk.operators.graph.components import connected_components
from roadrisk.operators.graph.kernels.searching import SearchOptions
from roadrisk.operators.graph.regions import DEFAULT_TILING, Regions, Tiling
from roadrisk.operators.graph.search import SEARCH_KEY, Objective, run_searches
from roadrisk.operators.joins import balanced_join, skewed_join
from roadrisk.operators.scoring import DANGER_UNITS, END_POSITION_COLUMNS, LENGTH_UNITS
from roadrisk.operators.topology import spatial_partition_key
from roadrisk.schemas import EDGE_ENDPOINT_COLUMNS
from roadrisk.sources.scratch import materialize, materialize_to_parquet

NODE_PAIR_KEY = ["origin_node", "dest_node"]

# Break ties by edge count, so the path with fewer edges is chosen when costs are equal.
SHORTEST = Objective("shortest", "length_units", tie="1")
SAFE = Objective("safe", "danger_units", tie="1")


class RoadNetwork:
    """A directed graph whose edges have endpoint coordinates, `length_m` and optional danger scores.

    Objectives can use `length_m`, `danger_weight` and `in_hotspot`, or the exact `length_units`
    (millimetres) and `danger_units` (billionths).
    """

    def __init__(self, edges: DataFrame, tiling: Tiling = DEFAULT_TILING) -> None:
        weights = {"length_m": F.min("length_m")}
        weights["length_units"] = to_scaled_integer(weights["length_m"], LENGTH_UNITS)
        if "danger_weight" in edges.columns:
            weights["danger_weight"] = F.min("danger_weight")
            weights["danger_units"] = to_scaled_integer(
                weights["danger_weight"], DANGER_UNITS
            )
        if "in_hotspot" in edges.columns:
            weights["in_hotspot"] = F.min("in_hotspot")
        # Parallel edges have the same midpoint and hence danger score, so keep only the shortest.
        grouped_edges = edges.groupBy(*EDGE_ENDPOINT_COLUMNS, *END_POSITION_COLUMNS)
        self.edges = materialize(
            grouped_edges.agg(*[expr.alias(name) for name, expr in weights.items()])
        )
        self.regions = Regions.of(self.edges, list(weights), tiling)

    @property
    def rows_per_task(self) -> int:
        """Approximate maximum number of rows per task when exploding routes or trips."""
        return self.regions.tiling.rows_per_task

    @cached_property
    def _components(self) -> DataFrame:
        links = self.edges.withColumnsRenamed({"edge_u": "a", "edge_v": "b"})
        return materialize(
            connected_components(links, near=spatial_partition_key("u_lat", "u_lon"))
        )

    def costs(
        self,
        pairs: DataFrame,
        objectives: Sequence[Objective],
        method: SearchOptions = SearchOptions(),
    ) -> DataFrame:
        """Add `objective`, the minimum `cost` and its `tie` to the distinct pairs that have a path.

        Each pair is searched under every objective unless it specifies an `objective`. Pairs with
        the same start node share a search, so pairs with their own `ceiling` must supply their own
        `search` ID. Such pairs should be known to have a path, because they are never pruned early.
        """
        return self._connect(pairs, objectives, method)

    def routes(
        self,
        pairs: DataFrame,
        objectives: Sequence[Objective],
        tolls: DataFrame | None = None,
    ) -> DataFrame:
        """Like `costs`, but also return each path's `node_ids`.

        Objectives must search forward and use the edge count as `tie`. Among paths with equal cost
        and edge count, the one with the lowest predecessor node ID is chosen, working backward
        from the destination.
        """
        paths = self._connect(pairs, objectives, SearchOptions(trace=True), tolls)
        return materialize(
            paths.withColumn("node_ids", F.reverse("trail")).drop("trail")
        )

    def measure(self, routes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add each route's `edge_count` and total `length_units` and `danger_units`."""
        metric_cols = ["length_units", "danger_units"]
        num_tasks = estimate_num_tasks(routes, F.size("node_ids"), self.rows_per_task)
        hops = explode_route_hops(
            repartition_if_needed(routes.select(*key, "node_ids"), num_tasks, *key)
        )
        edges = self.edges.select(*EDGE_ENDPOINT_COLUMNS, *metric_cols)
        totals = (
            repartition_if_needed(
                balanced_join(
                    hops, edges, EDGE_ENDPOINT_COLUMNS, num_tasks, self.rows_per_task
                ),
                num_tasks,
                *key,
            )
            .groupBy(*key)
            .agg(*[F.sum(name).alias(name) for name in metric_cols])
        )
        routes_with_totals = (
            repartition_if_needed(routes, num_tasks, *key)
            .join(totals, list(key), "left")
            .fillna(0, metric_cols)
        )
        return routes_with_totals.withColumn(
            "edge_count", (F.size("node_ids") - 1).cast("long")
        )

    def _hopeful(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs that span components, or lack an edge out of the origin or into the destination.

        Their searches would explore a whole region and pass a label for every boundary node to the
        next region.
        """
        non_loop_edges = self.edges.filter("edge_u != edge_v")
        annotated_pairs = pairs
        for node_col, edge_col in zip(NODE_PAIR_KEY, EDGE_ENDPOINT_COLUMNS):
            endpoint_nodes = non_loop_edges.select(
                F.col(edge_col).alias(node_col)
            ).distinct()
            node_components = self._components.toDF(node_col, f"{node_col}_part").join(
                endpoint_nodes, node_col
            )
            annotated_pairs = skewed_join(
                annotated_pairs, node_components, [node_col], "left"
            )
        candidate_pairs = annotated_pairs.filter(
            "origin_node = dest_node OR origin_node_part = dest_node_part"
        )
        return materialize_to_parquet(candidate_pairs.select(pairs.columns))

    def _connect(
        self,
        pairs: DataFrame,
        objectives: Sequence[Objective],
        method: SearchOptions,
        tolls: DataFrame | None = None,
    ) -> DataFrame:
        # Skip prefiltering for small batches, which do not justify computing components, and for
        # approximate searches, whose estimates depend on the other targets in the search.
        can_prefilter = (
            self.regions.is_cut
            and "search" not in pairs.columns
            and method.stretch == 1
        )
        if can_prefilter and pairs.count() > self.regions.tiling.searches_per_lane:
            pairs = self._hopeful(pairs)
        if "objective" not in pairs.columns:
            pairs = pairs.withColumn(
                "objective", explode_values(objective.name for objective in objectives)
            )
        is_backward = F.col("objective").isin(
            [objective.name for objective in objectives if objective.backward]
        )
        origin, dest = map(F.col, NODE_PAIR_KEY)
        start = F.when(is_backward, dest).otherwise(origin)
        requests = pairs.withColumns(
            {
                "start": start,
                "node_id": F.when(is_backward, origin).otherwise(dest),
                "search": F.col("search") if "search" in pairs.columns else start,
            }
        )
        limit_aggs = [
            F.max(name).alias(name)
            for name in ("bound", "ceiling")
            if name in pairs.columns
        ]
        seeds = requests.groupBy(*SEARCH_KEY, F.col("start").alias("node_id")).agg(
            F.count("*").alias("target_count"), *limit_aggs
        )
        labels = run_searches(
            self.regions,
            objectives,
            seeds,
            targets=requests.select(*SEARCH_KEY, "node_id"),
            tolls=tolls,
            method=method,
            components=None if "search" in pairs.columns else lambda: self._components,
        )
        result_cols = ["cost", "tie", "trail"] if method.trace else ["cost", "tie"]
        # Force a sort-merge join: Spark would size `requests` by the compressed pairs and broadcast it.
        results = requests.hint("merge").join(labels, [*SEARCH_KEY, "node_id"])
        return results.select(*pairs.columns, *result_cols)


def explode_route_hops(routes: DataFrame) -> DataFrame:
    """Explode each route's `node_ids` into one row per hop from `edge_u` to `edge_v`."""
    hop_count = F.size("node_ids") - 1
    endpoint_arrays = [
        F.slice("node_ids", start, hop_count).alias(name)
        for start, name in enumerate(EDGE_ENDPOINT_COLUMNS, 1)
    ]
    return routes.select("*", F.inline(F.arrays_zip(*endpoint_arrays))).drop("node_ids")
