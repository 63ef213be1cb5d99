"""Test small cases against hand-computed results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from roadrisk import schemas
from roadrisk.functions.grid import cell_lower_bound, cell_index
from roadrisk.functions.labels import hotspot_label
from roadrisk.operators import cleaning, hotspots, ordering, scoring
from roadrisk.operators.routing.network import RoadNetwork
from roadrisk.settings import RiskRules
from tests.support import assert_same_rows


def evaluate_expression(spark, expression, inputs, schema):
    return [
        row[0]
        for row in spark.createDataFrame(inputs, schema).select(expression).collect()
    ]


def test_cell_bounds_round_down_and_boundary_may_fall_in_lower_cell(spark):
    lower_bound = cell_lower_bound(cell_index("value", 0.001), 0.001)
    coordinates = [44.3187, -39.6423, 41.846]
    assert evaluate_expression(spark, lower_bound, coordinates, "double") == [
        44.318,
        -39.643,
        41.845,
    ]


def test_hotspot_label_rounds_half_up(spark):
    label = hotspot_label("a", "b", "c")
    assert evaluate_expression(
        spark, label, [(0.8125, 1200, 2.675)], "a double, b long, c double"
    ) == ["Danger: 0.813 | Reports: 1200 | Avg sev: 2.68"]


def test_deduplicates_by_cell_not_by_distance(spark):
    reports = [
        ("mild", 41.85001, 2),
        ("severe", 41.850049, 4),
        ("next door", 41.850051, 1),
    ]
    report_rows = [
        (report_id, lat, 1.00001, severity, None, None, None)
        for report_id, lat, severity in reports
    ]
    clean_df = cleaning.clean_reports(
        spark.createDataFrame(report_rows, schemas.REPORT_SCHEMA)
    )
    assert {row.report_id for row in clean_df.collect()} == {"severe", "next door"}


@pytest.mark.parametrize(
    ("rules", "scores"),
    [
        (RiskRules(), [0.84, 0.34]),
        (RiskRules(min_count=10, min_severity=1.0), [0.36, 0.752]),
    ],
)
def test_counts_are_normalized_by_largest_hotspot(spark, rules, scores):
    cells = [(10, 3.0), (3, 2.0), (2, 5.0), (50, 1.9)]
    cells_df = spark.createDataFrame(cells, "report_count long, avg_severity double")
    scored_df = hotspots.score_hotspots(cells_df, rules)
    assert [row.cell_danger_score for row in scored_df.collect()] == scores


def test_risk_rules_reject_zero_cell_size():
    with pytest.raises(ValueError):
        RiskRules(cell_size=0)


def build_network(spark, edges):
    schema = "edge_u long, edge_v long, length_m double, danger_weight double"
    edges_df = spark.createDataFrame(edges, schema)
    nodes_df = spark.range(6).selectExpr(
        "id AS node_id", "id * 1e-4 AS lat", "0D AS lon"
    )
    trip_df = spark.range(1).selectExpr(
        "id AS trip_id", "0L AS origin_node", "5L AS dest_node"
    )
    return RoadNetwork(scoring.with_end_positions(edges_df, nodes_df)), trip_df


def test_rank_median_and_top_n_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = random.Random(2).sample(range(10**6), 1001)
    df = session.createDataFrame(
        [(n % 3 // 2, n) for n in numbers], "kind int, value long"
    )
    ranked_df = ordering.with_rank(df.select("value"), [F.col("value")], "rank")
    assert_same_rows(
        ranked_df, [(value, rank) for rank, value in enumerate(sorted(numbers), 1)]
    )
    medians = [
        (k, float(statistics.median(n for n in numbers if n % 3 // 2 == k)))
        for k in (0, 1)
    ]
    with_ids_df = df.withColumn("id", -F.col("value"))
    assert_same_rows(
        ordering.compute_exact_median(with_ids_df, "kind", "value", "id", "median"),
        medians,
    )
    group_ranked_df = ordering.with_rank_in_group(
        df, ["kind"], [F.col("value")], "rank", 100
    )
    values_by_kind = [
        sorted(n for n in numbers if n % 3 // 2 == kind) for kind in (0, 1)
    ]
    assert_same_rows(
        group_ranked_df,
        [(k, n, rank) for k in (0, 1) for rank, n in enumerate(values_by_kind[k], 1)],
    )
    top_df = ordering.take_top_n(
        df.repartition(20), [F.col("value")], 30, rows_per_task=1
    )
    assert [row.value for row in top_df.collect()] == sorted(numbers)[:30]
