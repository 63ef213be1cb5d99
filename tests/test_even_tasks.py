"""Task skew tests: steps that explode routes, trips or cells must balance tasks by row count."""

import json
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.graph import search
from roadrisk.operators.graph.regions import Tiling
from roadrisk.operators.joins import balanced_join
from roadrisk.operators.routing.network import RoadNetwork
from roadrisk.operators.spatial.nearest import NodeIndex
from roadrisk.sources.scratch import materialize_to_parquet
from tests.support import assert_same_rows
from tests.test_region_work import make_street_edges
from tests.test_search_effort import EDGE_SCHEMA, trips

NODES, HOPS, ROWS_PER_TASK = 2000, 40, 1000
ENDPOINT_PAIRS = [
    pair
    for start in range(0, NODES - HOPS, 20)
    for pair in ((start, start + HOPS), (start + HOPS, start))
]
OBJECTIVES = ("shortest", "safe")


@pytest.fixture(scope="module")
def network(spark):
    edges_df = spark.newSession().createDataFrame(make_street_edges(NODES), EDGE_SCHEMA)
    return RoadNetwork(edges_df, Tiling(rows_per_task=ROWS_PER_TASK))


@contextmanager
def assert_task_shuffle_below(spark, limit):
    """Assert that every task of the jobs started in this block writes fewer than `limit` shuffle records."""
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    records_written = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 1000)
        metrics = [tasks.apply(i).taskMetrics() for i in range(tasks.size())]
        records_written += [
            m.get().shuffleWriteMetrics().recordsWritten()
            for m in metrics
            if m.isDefined()
        ]
    assert 0 < max(records_written) < limit


def test_balanced_join_splits_skewed_key_across_tasks(spark):
    hops_df = materialize_to_parquet(
        spark.range(8 * ROWS_PER_TASK).selectExpr("id AS route", "7L AS edge")
    )
    edges_df = spark.range(10).selectExpr("id AS edge", "id * 10 AS length")
    joined_df = balanced_join(hops_df, edges_df, ["edge"], 8, ROWS_PER_TASK)
    assert_same_rows(joined_df, [(7, route, 70) for route in range(8 * ROWS_PER_TASK)])
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 2 * ROWS_PER_TASK


def test_tiling_of_wide_network_is_split_across_tasks(spark):
    edges_df = spark.createDataFrame(make_street_edges(400), EDGE_SCHEMA)
    with assert_task_shuffle_below(spark, 3 * ROWS_PER_TASK):
        regions = RoadNetwork(edges_df, Tiling(grid_bits=20, rows_per_task=80)).regions
    baseline_regions = RoadNetwork(edges_df, Tiling(grid_bits=20)).regions
    assert_same_rows(regions.arcs, baseline_regions.arcs)
    assert_same_rows(regions.members, baseline_regions.members)


def test_snap_splits_voxel_expansion_across_tasks(spark):
    nodes_df = spark.range(100).selectExpr(
        "id AS node_id", "1D AS lat", "id / 1e3 AS lon"
    )
    points_df = spark.range(900).selectExpr("id", "1D AS lat", "(id - 4) / 9e3 AS lon")
    with assert_task_shuffle_below(spark, 3 * ROWS_PER_TASK):
        snapped_df = NodeIndex(nodes_df).snap(points_df, ROWS_PER_TASK)
        assert_same_rows(
            snapped_df.select("id", "node_id"), [(i, i // 9) for i in range(900)]
        )
