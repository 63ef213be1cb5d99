"""Test spatial operators against brute-force pairwise comparisons."""

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from roadrisk import schemas
from roadrisk.operators.spatial.nearest import NodeIndex
from roadrisk.plans import hotspots
from tests.brute_force import groups, great_circle_distance_m, neighbours_within
from tests.support import assert_same_rows, rows, runs_job, run_statement


def cluster_by_distance(reports):
    reports_by_point = defaultdict(list)
    for report in reports:
        reports_by_point[report[1:3]].append(report[:4])
    points = list(reports_by_point)
    edges = [
        (i, j)
        for i, neighbours in enumerate(neighbours_within(points, 5))
        for j in neighbours
    ]
    for component in groups(range(len(points)), edges):
        members = [
            report for index in component for report in reports_by_point[points[index]]
        ]
        yield *min(members, key=lambda report: (-report[3], *report[:3])), len(members)


def dbscan(reports):
    points = [report[1:3] for report in reports]
    neighbours = neighbours_within(points, 25)
    cores = {
        index
        for index, neighbourhood in enumerate(neighbours)
        if len(neighbourhood) >= 5
    }
    cluster_ids = {}
    for component in groups(
        cores, [(i, j) for i in cores for j in neighbours[i] if j in cores]
    ):
        cluster_ids.update(
            dict.fromkeys(component, min(points[index] for index in component))
        )
    for index, report in enumerate(reports):
        adjacent_clusters = [
            cluster_ids[neighbour]
            for neighbour in neighbours[index]
            if neighbour in cores
        ]
        point_type = (
            "core" if index in cores else "border" if adjacent_clusters else "noise"
        )
        yield *report[:3], point_type, *min(adjacent_clusters, default=(None, None))


def generate_blobs(step_m, spread_m):
    """Generate dense report clusters separated by gaps slightly above or below `step_m`."""
    rng, degrees_per_m = random.Random(3), 1 / 111_195
    centres = np.cumsum(
        [step_m + spread_m * rng.uniform(0.8, 1.1) for _ in range(12)]
    ).tolist()
    return [
        (
            f"R{rng.randrange(500)}",
            (centre + rng.uniform(0, spread_m)) * degrees_per_m,
            (rng.uniform(-0.5, 0.5) * spread_m * degrees_per_m + 360) % 360 - 180,
            rng.randint(1, 5),
            *[None] * 3,
        )
        for centre in centres
        for _ in range(rng.choice([1, 150, 150]))
    ]


@runs_job(hotspots.hotspot_zones)
def test_hotspot_zones(run, data_dir):
    cells = {
        row[:2]: (row[4], row[-1])
        for row in rows(run_statement(data_dir, "detect_hotspots"))
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    edges = [
        (a, b)
        for a in cells
        for i, j in offsets
        if (b := (a[0] + i, a[1] + j)) in cells
    ]
    expected = []
    for zone in groups(cells, edges):
        counts, scores = zip(*[cells[cell] for cell in zone])
        expected.append(
            (*min(zone), len(zone), sum(counts), max(scores), sum(scores) / len(zone))
        )
    assert_same_rows(run.result, expected)


@pytest.mark.parametrize("nodes_per_voxel", [1024, 3])
def test_nearest_node_matches_brute_force_worldwide(spark, nodes_per_voxel):
    rng = random.Random(5)

    def generate_points(count):
        for _ in range(count):
            lat, lon = rng.choice([(0, 0), (90, 0), (-45, 180), (45, 90)])
            max_offset = 10 ** rng.uniform(-4, 1.5)
            lat = min(90.0, lat + rng.uniform(-max_offset, max_offset) - 1e-5)
            yield lat, (lon + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180

    nodes = [
        (rng.randrange(10**12), *coords) for coords in list(generate_points(400)) * 2
    ]
    points = [*generate_points(400), (-90.0, 0.0), (-45.0, -90.0)]
    ids, lats, lons = map(np.array, zip(*sorted(nodes)))
    expected = []
    for point in points:
        distances = great_circle_distance_m(*point, lats, lons)
        expected.append(
            (*point, int(ids[distances.round(6).argmin()]), float(distances.min()))
        )
    index = NodeIndex(
        spark.createDataFrame(nodes, schemas.NODE_SCHEMA),
        nodes_per_voxel=nodes_per_voxel,
    )
    snapped_df = index.snap(spark.createDataFrame(points, "lat double, lon double"))
    assert_same_rows(snapped_df, expected, tolerance=1e-5)


def test_distant_node_cluster_does_not_slow_unrelated_lookups(spark):
    descent_counts = []

    class CountingIndex(NodeIndex):
        def _descend(self, query_df):
            descent_counts.append(query_df.count())
            return super()._descend(query_df)

    grid_df = spark.range(900).selectExpr(
        "id node_id", "id % 30 / 1e3 lat", "(id div 30) / 1e3 lon"
    )
    cluster_df = spark.range(900, 2000).selectExpr(
        "id", "40 + id / 1e9 lat", "100D lon"
    )
    points_df = grid_df.selectExpr(
        "lat + 3e-4 AS lat", "if(node_id < 7, 1, lon + 4e-4) AS lon"
    )
    baseline, with_cluster = (
        rows(CountingIndex(df).snap(points_df))
        for df in (grid_df, grid_df.union(cluster_df))
    )
    assert_same_rows(with_cluster, baseline)
    assert descent_counts == [7, 7]
