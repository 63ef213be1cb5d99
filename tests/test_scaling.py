"""Test physical plan properties that only affect performance at scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadrisk.operators import cleaning, ordering, scoring
from roadrisk.operators.graph.regions import Regions, Tiling
from roadrisk.operators.joins import skewed_join
from roadrisk.operators.spatial import nearest
from roadrisk.sources.scratch import materialize_to_parquet, store_with
from roadrisk.sources.tables import read_input
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_prunes_filters_and_deduplicates_before_single_shuffle(
    spark, folders, plan_of
):
    plan = plan_of(
        cleaning.defects(read_input(spark, folders["awkward"], "raw_reports"))
    )
    plan_tree = plan.split("\n\n")[0]
    scan_lines = [
        line
        for line in plan.splitlines()
        if line.startswith(("PushedFilters", "ReadSchema"))
    ]
    assert (
        "LessThanOrEqual(lat,90.0)" in scan_lines[0] and "source" not in scan_lines[1]
    )
    assert plan_tree.count("Exchange") == 1
    assert "WindowGroupLimit" in plan_tree.split("Exchange")[1]


def test_audit_is_recomputed_if_a_task_is_counted_twice(
    spark, folders, monkeypatch, plan_of
):
    # A constant ID makes every row look like the first row of the same task.
    patched_functions = SimpleNamespace(
        **vars(F) | {"monotonically_increasing_id": lambda: F.lit(0)}
    )
    monkeypatch.setattr(cleaning, "F", patched_functions)
    reports_df = read_input(spark, folders["awkward"], "raw_reports")
    _, audit_df = cleaning.clean_with_audit(reports_df, materialize_to_parquet)
    assert "Scan" in plan_of(audit_df)


def test_filter_lowest_buckets_keeps_only_buckets_needed_for_limit(spark):
    df = spark.range(1000)
    bucket = F.expr("id div 10")
    row_counts = [
        ordering.filter_lowest_buckets(df, bucket, limit).count()
        for limit in (30, 31, 5000)
    ]
    assert row_counts == [30, 40, 1000]


def test_skewed_join_splits_hot_key_between_two_aggregations(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "least(id, 500) AS key"
    )
    totals_df = (
        skewed_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("count")
    )
    assert len(totals_df.collect()) == 501
    assert "skew=true" in plan_of(totals_df)


def test_points_exploded_by_voxel_are_not_broadcast(spark, monkeypatch, plan_of):
    session = spark.newSession()
    nodes_df = session.range(3000).selectExpr(
        "id AS node_id", "id % 60 / 1e3 lat", "id / 6e4 lon"
    )
    index, plans = nearest.NodeIndex(nodes_df), []

    def spy_store_with(df, metric):
        if df.sparkSession is session:
            plans.append(plan_of(df).split("\n\n")[0])
        return store_with(df, metric)

    monkeypatch.setattr(nearest, "store_with", spy_store_with)
    points_df = materialize_to_parquet(
        nodes_df.filter("node_id < 5").withColumnRenamed("node_id", "at")
    )
    assert_same_rows(
        index.snap(points_df).select("at", "node_id"), [(n, n) for n in range(5)]
    )
    assert "Generate" in plans[0] and "BroadcastExchange" not in plans[0]


def test_region_size_is_bounded_around_high_degree_node(spark):
    nodes_df = spark.range(3000).selectExpr(
        "id AS node_id", "id % 60 / 1e3 lat", "id / 6e4 lon"
    )
    edges_df = spark.range(1, 3000).selectExpr(
        "stack(2, id - 1, id, 0L, id) AS (edge_u, edge_v)"
    )
    regions = Regions.of(
        scoring.with_end_positions(edges_df, nodes_df), tiling=Tiling(max_edges=500)
    )
    max_region_size = (
        regions.arcs.groupBy("region").count().agg(F.max("count")).first()[0]
    )
    assert max_region_size <= 1.1 * 2 * 500
