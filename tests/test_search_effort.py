"""Test how far searches expand on a long street grid partitioned into many regions."""

from dataclasses import replace

import pytest

from roadrisk.operators.graph.regions import Regions, Tiling
from roadrisk.operators.routing.network import SHORTEST, RoadNetwork
from tests.support import assert_same_rows, rows

ROWS, COLUMNS = 8, 400
TILING = Tiling(max_edges=1500, grid_bits=20)
ISLAND, NO_WAY_IN, WALLED_IN = -1, -3, -4
EDGE_SCHEMA = """edge_u long, edge_v long, u_lat double, u_lon double, v_lat double, v_lon double,
    length_m double, danger_weight double, in_hotspot boolean"""


def node(row, column):
    return row * COLUMNS + column


def node_position(node_id):
    row, column = divmod(node_id, COLUMNS) if node_id >= 0 else (3.5, 20.5)
    return 0.001 * row + 0.0001, 0.001 * column + 0.0001


def make_edge(u, v, danger=0.05, length=111.0):
    return u, v, *node_position(u), *node_position(v), length, danger, danger > 0.05


def make_bidirectional_edges(u, v, danger=0.05):
    return [make_edge(u, v, danger), make_edge(v, u, danger)]


@pytest.fixture(scope="module")
def grid(spark):
    edges = [
        *make_bidirectional_edges(ISLAND, ISLAND - 1),
        *make_bidirectional_edges(WALLED_IN, node(3, 20), 0.9),
    ]
    edges.append(make_edge(NO_WAY_IN, node(3, 20)))
    for u in range(ROWS * COLUMNS):
        edges += make_bidirectional_edges(u, u - 1) if u % COLUMNS else []
        edges += make_bidirectional_edges(u, u - COLUMNS) if u >= COLUMNS else []
    network = RoadNetwork(spark.createDataFrame(edges, EDGE_SCHEMA), TILING)
    assert network.regions.arcs.select("region").distinct().count() > 15
    return network


@pytest.fixture
def passes(grid, monkeypatch):
    return record_passes(grid, monkeypatch)


def record_passes(network, monkeypatch):
    """Return a list that collects each pass's start labels as (objective, search, node_id) rows."""
    labels_by_pass = []

    class SpyRegions(Regions):
        def visit(self, labels, *args):
            labels_by_pass.append(
                rows(labels.filter("starts").select("objective", "search", "node_id"))
            )
            return super().visit(labels, *args)

    monkeypatch.setattr(network, "regions", SpyRegions(**vars(network.regions)))
    return labels_by_pass


def trips(network, *pairs):
    trip_rows = [(trip_id, *pair) for trip_id, pair in enumerate(pairs)]
    schema = "trip_id long, origin_node long, dest_node long"
    return network.edges.sparkSession.createDataFrame(trip_rows, schema)


def max_column_reached(labels_by_pass):
    return max(
        node_id % COLUMNS
        for labels in labels_by_pass
        for _, _, node_id in labels
        if node_id >= 0
    )


def test_cross_region_search_stays_near_route(grid, passes):
    [route] = grid.routes(trips(grid, (node(2, 10), node(5, 45))), [SHORTEST]).collect()
    east_leg = [node(2, column) for column in range(10, 46)]
    north_leg = [node(r, 45) for r in (3, 4, 5)]
    assert route.node_ids == east_leg + north_leg
    assert len(passes) <= 4 and max_column_reached(passes) < 60


def test_search_for_unreachable_targets_terminates_early(grid, passes):
    origin, dest = node(0, 10), node(0, 130)
    costs_df = grid.costs(
        trips(grid, *[(origin, target) for target in (ISLAND, NO_WAY_IN, dest)]),
        [SHORTEST],
    )
    assert rows(costs_df.select("dest_node", "tie")) == [(dest, 120)]
    assert max_column_reached(passes) < COLUMNS / 2


def test_targets_of_single_origin_are_split_across_tasks(grid, monkeypatch):
    trips_df = trips(
        grid, *[(node(4, 12), node(r, c)) for r in range(ROWS) for c in range(40)]
    )
    expected = rows(grid.routes(trips_df, [SHORTEST]))
    label_counts = []

    class SpyRegions(Regions):
        def visit(self, labels, weight_fn, kernel, schema, divisible):
            def count_labels(task_labels, arcs):
                return kernel(task_labels, arcs)[:1].set_column(
                    6, "tie", [[task_labels.num_rows]]
                )

            label_counts.extend(
                rows(
                    super().visit(labels, weight_fn, count_labels, schema, divisible)[
                        0
                    ][["tie"]]
                )
            )
            return super().visit(labels, weight_fn, kernel, schema, divisible)

    small_lane_regions = replace(grid.regions, tiling=replace(TILING, rows_per_lane=50))
    monkeypatch.setattr(grid, "regions", SpyRegions(**vars(small_lane_regions)))
    assert_same_rows(grid.routes(trips_df, [SHORTEST]), expected)
    assert max(label_counts)[0] < 80
