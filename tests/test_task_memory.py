"""Test that per-task routing memory does not grow with trip count or network size."""

import re
from dataclasses import replace

import pytest

from roadrisk.operators.graph import search
from roadrisk.operators.graph.regions import Tiling
from roadrisk.operators.joins import skewed_join
from roadrisk.operators.routing.network import SHORTEST, RoadNetwork
from roadrisk.sources.scratch import materialize_to_parquet, store_with
from tests.support import assert_same_rows
from tests.test_region_work import make_street_edges
from tests.test_search_effort import EDGE_SCHEMA, trips


@pytest.fixture(scope="module")
def cut_street(spark):
    edges_df = spark.newSession().createDataFrame(make_street_edges(100), EDGE_SCHEMA)
    return RoadNetwork(edges_df, Tiling(max_edges=100, grid_bits=20))


def test_trips_are_not_broadcast_when_joined_to_costs(spark, capsys):
    network = RoadNetwork(spark.createDataFrame(make_street_edges(10), EDGE_SCHEMA))
    costs_df = network.costs(
        materialize_to_parquet(trips(network, (0, 3), (9, 4))), [SHORTEST]
    )
    costs_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert_same_rows(costs_df.select("trip_id", "tie"), [(0, 3), (1, 5)])


def test_only_cross_region_routes_are_reconstructed_with_joins(cut_street, monkeypatch):
    joined_searches = set()

    def spy_skewed_join(left_df, right_df, on, how="inner"):
        if (
            right_df.sparkSession is cut_street.edges.sparkSession
            and "leg" in right_df.columns
        ):
            joined_searches.update(row.search for row in right_df.collect())
        return skewed_join(left_df, right_df, on, how)

    monkeypatch.setattr(search, "skewed_join", spy_skewed_join)
    routes_df = cut_street.routes(trips(cut_street, (2, 4), (15, 35)), [SHORTEST])
    assert_same_rows(
        routes_df.select("trip_id", "node_ids"), [(0, [2, 3, 4]), (1, [*range(15, 36)])]
    )
    assert joined_searches == {15}


def test_each_task_writes_arcs_for_few_regions(spark):
    tiling = Tiling(max_edges=100, grid_bits=20)
    files = RoadNetwork(
        spark.createDataFrame(make_street_edges(400), EDGE_SCHEMA), tiling
    ).regions.arcs.inputFiles()
    task_ids = [re.search(r"/part-(\d+)", file)[1] for file in files]
    assert len(files) > 12 and max(map(task_ids.count, task_ids)) <= 4


def test_boundary_labels_are_merged_by_multiple_tasks_then_dropped(
    cut_street, monkeypatch
):
    session = cut_street.edges.sparkSession
    file_counts = []

    def spy_store_with(df, metric):
        stored_df, metric_value = store_with(df, metric)
        if df.sparkSession is session:
            file_counts.append(len(stored_df.inputFiles()))
        return stored_df, metric_value

    monkeypatch.setattr(search, "store_with", spy_store_with)
    tiling = replace(cut_street.regions.tiling, labels_per_task=2)
    searches_df = session.range(10, 20).selectExpr(
        "'shortest' AS objective", "id AS search"
    )
    labels_df = search.run_searches(
        replace(cut_street.regions, tiling=tiling),
        [SHORTEST],
        searches_df.selectExpr("*", "search AS node_id", "1L AS target_count"),
        targets=searches_df.selectExpr("*", "35L AS node_id"),
    )
    expected = [
        (origin, node_id, node_id - origin)
        for origin in range(10, 20)
        for node_id in (origin, 35)
    ]
    assert_same_rows(labels_df.select("search", "node_id", "tie"), expected)
    assert file_counts[0] > 1
