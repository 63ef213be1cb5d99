"""Test shuffle volume, label counts and memory use when many searches run in one region."""

import math
from operator import length_hint

import pyarrow as pa
import pytest

from roadrisk.operators.graph.kernels import packing, relaxing
from roadrisk.operators.graph.kernels.searching import SearchOptions
from roadrisk.operators.graph.regions import Tiling
from roadrisk.operators.routing.network import SHORTEST, RoadNetwork
from tests.support import assert_same_rows, rows
from tests.test_search_effort import (
    EDGE_SCHEMA,
    make_bidirectional_edges,
    make_edge,
    trips,
    record_passes,
)

STREET_LENGTH = 300


def make_street_edges(length=STREET_LENGTH):
    return [
        edge for u in range(length - 1) for edge in make_bidirectional_edges(u, u + 1)
    ]


def max_stage_shuffle_rows(spark, job_group):
    """Return the largest number of shuffle records written by any stage in the job group."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    ]
    return max(
        context.statusStore().lastStageAttempt(s).shuffleWriteRecords() for s in stages
    )


def test_hot_region_is_not_replicated_row_by_row(spark):
    network = RoadNetwork(
        spark.createDataFrame(make_street_edges(), EDGE_SCHEMA),
        Tiling(searches_per_lane=4),
    )
    trips_df = trips(network, *[(origin, 0) for origin in range(STREET_LENGTH)])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "busy region")
    try:
        costs_df = network.costs(trips_df, [SHORTEST])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_stage_shuffle_rows(spark, "busy region") <= 2 * len(make_street_edges())
    assert_same_rows(
        costs_df.select("origin_node", "tie"), [(u, u) for u in range(STREET_LENGTH)]
    )


@pytest.mark.parametrize("origins", [1, 100])
def test_arcs_are_packed_before_their_first_shuffle(spark, origins):
    session = spark.newSession()
    network = RoadNetwork(
        session.createDataFrame(make_street_edges(), EDGE_SCHEMA),
        Tiling(searches_per_lane=4),
    )
    trips_df = trips(network, *[(origin, 0) for origin in range(origins)])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{origins} origins")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        costs_df = network.costs(trips_df, [SHORTEST])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_stage_shuffle_rows(spark, f"{origins} origins") < len(
        make_street_edges()
    )
    assert_same_rows(
        costs_df.select("origin_node", "tie"), [(u, u) for u in range(origins)]
    )


def test_packing_limits_buffer_size_and_preserves_all_arcs():
    arcs = pa.Table.from_pylist(
        [{"region": n % 3, "cell": 0, "node_id": n} for n in range(100)]
    )
    batches = iter(arcs.to_batches(10))
    packed_batches = packing.pack_arcs(batches, ["region"], at_a_time=30)
    first_batch = next(packed_batches)
    assert length_hint(batches) == 7
    packed = pa.Table.from_batches([first_batch, *packed_batches])
    for region in range(3):
        region_arcs = packing.unpack_arcs(
            packed.filter(packed["region"].to_numpy() == region)
        )
        assert region_arcs["node_id"].to_pylist() == list(range(region, 100, 3))


def test_unreachable_trips_are_skipped_in_large_batches(spark, monkeypatch):
    island = -1
    source_only_node = -3
    missing_node = -9
    edges = [
        *make_street_edges(100),
        *make_bidirectional_edges(island, island - 1),
        make_edge(source_only_node, 20),
    ]
    tiling = Tiling(max_edges=100, grid_bits=20, searches_per_lane=4)
    network = RoadNetwork(spark.createDataFrame(edges, EDGE_SCHEMA), tiling)
    labels_by_pass = record_passes(network, monkeypatch)
    expected = [
        (1, 3, 2),
        (source_only_node, 21, 2),
        (island, island - 1, 1),
        (missing_node, missing_node, 0),
    ]
    pairs = [
        *[row[:2] for row in expected],
        (50, island),
        (51, source_only_node),
        (52, missing_node),
    ]
    costs_df = network.costs(trips(network, *pairs), [SHORTEST])
    assert_same_rows(costs_df.select("origin_node", "dest_node", "tie"), expected)
    assert {search for _, search, _ in labels_by_pass[0]} == {
        origin for origin, *_ in expected
    }


@pytest.fixture
def search_street():
    """Return a function that searches a single-street region and returns each target's cost and leg."""
    arc_defaults = {
        "cell": 0,
        "exits": False,
        "watched": False,
        "cost": 1.0,
        "tie": 1,
        "level": 0.0,
    }
    arcs = pa.Table.from_pylist(
        [
            {"node_id": u, "other_id": v, **arc_defaults}
            for u, v, *_ in make_street_edges()
        ]
    )
    label_defaults = {
        "objective": "any",
        "cost": 0.0,
        "tie": 0,
        "bound": math.inf,
        "ceiling": math.inf,
    }

    def run_searches(pairs):
        labels = [
            {
                "search": origin,
                "node_id": node_id,
                "starts": is_start,
                "wanted": not is_start,
            }
            | {"toll": 0.0 if is_start else 5.0, "target_count": 1, **label_defaults}
            for origin, dest in pairs
            for node_id, is_start in ((origin, True), (dest, False))
        ]
        result = SearchOptions(trace=True).run(pa.Table.from_pylist(labels), arcs)
        return rows(result.select(["search", "cost", "leg"]))

    return run_searches


def test_search_chunks_reuse_buffers_without_leaking_labels(search_street, monkeypatch):
    allocation_sizes = []
    original_init = relaxing.Labels.__init__

    def spy_init(labels, slots):
        allocation_sizes.append(slots)
        original_init(labels, slots)

    monkeypatch.setattr(relaxing, "_SLOTS_PER_CHUNK", 2 * STREET_LENGTH)
    monkeypatch.setattr(relaxing.Labels, "__init__", spy_init)
    result = search_street([(u, u + 3) for u in range(99)])
    legs = [((u + 3, 8.0), (u + 2, 2.0), (u + 1, 1.0), (u, 0.0)) for u in range(99)]
    assert result == [(u, 8.0, leg) for u, leg in enumerate(legs)]
    assert allocation_sizes == [2 * STREET_LENGTH]


def test_region_without_exits_is_not_searched_for_external_target(
    search_street, monkeypatch
):
    expanded_slots = []
    original_expand = relaxing.AdjacencyIndex.expand

    def spy_expand(adjacency, slots):
        expanded_slots.extend(slots)
        return original_expand(adjacency, slots)

    monkeypatch.setattr(relaxing.AdjacencyIndex, "expand", spy_expand)
    assert search_street([(7, 10 * STREET_LENGTH)]) == []
    assert len(expanded_slots) == 1
