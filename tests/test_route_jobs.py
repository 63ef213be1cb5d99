"""Test the route reporting jobs against a reference Dijkstra implementation."""

import json
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from roadrisk.plans import routes
from tests.brute_force import get_reference_network
from tests.support import assert_same_rows, run_query, rows, runs_job, run_statement

OBJECTIVES = ("shortest", "safe")


@pytest.fixture
def roads(data_dir):
    return get_reference_network(data_dir)


@runs_job(routes.compare_routes)
def test_compare_routes(run, roads):
    assert_same_rows(run.result, roads.comparison())


@runs_job(routes.route_metrics)
def test_route_metrics_for_both_objectives(run, roads):
    expected = [
        (
            trip_id,
            objective,
            bool(roads.route(objective, *endpoints)),
            *roads.figures(objective, *endpoints)[:3],
        )
        for trip_id, *endpoints in roads.trips
        for objective in OBJECTIVES
    ]
    assert_same_rows(run.result, expected)


@runs_job(routes.shortest_routes)
def test_shortest_routes(run, roads):
    paths = {
        trip_id: roads.route("shortest", *endpoints)
        for trip_id, *endpoints in roads.trips
    }
    expected = [
        (t, bool(nodes), roads.totals(nodes)[0] / 1e3, nodes)
        for t, nodes in paths.items()
    ]
    assert_same_rows(run.result, expected)


@runs_job(routes.safest_routes)
def test_safest_routes(run, roads):
    paths = {
        trip_id: roads.route("safe", *endpoints) for trip_id, *endpoints in roads.trips
    }
    expected = [
        (t, bool(nodes), roads.totals(nodes)[1] / 1e9, nodes)
        for t, nodes in paths.items()
    ]
    assert_same_rows(run.result, expected, tolerance=0)


@runs_job(routes.route_benefit_summary)
def test_benefit_summary(run, roads):
    trips_by_band = defaultdict(list)
    for (_, *endpoints), row in zip(roads.trips, roads.comparison()):
        if row[2] > 0:
            rerouted = roads.route("shortest", *endpoints) != roads.route(
                "safe", *endpoints
            )
            trips_by_band[int(row[2] // 1000)].append((rerouted, *row[-3:]))
    expected = []
    for band, trips in trips_by_band.items():
        rerouted, reduction, overhead, seconds = zip(*trips)
        averages = mean(reduction), median(reduction), mean(overhead)
        expected.append((band, len(trips), sum(rerouted), *averages, sum(seconds) / 60))
    assert_same_rows(run.result, expected)


@runs_job(routes.route_traffic_shift)
def test_traffic_shift(run, roads):
    shortest, safe = edge_counters = Counter(), Counter()
    for _, *endpoints in roads.trips:
        for objective, counter in zip(OBJECTIVES, edge_counters):
            nodes = roads.route(objective, *endpoints)
            counter.update(zip(nodes, nodes[1:]))
    expected = [
        (*edge, shortest[edge], safe[edge], safe[edge] - shortest[edge])
        for edge in {*shortest, *safe}
    ]
    assert_same_rows(run.result, expected)


def expected_map_points(data_dir, reference_network):
    trip_coords = {row[0]: row[1:] for row in rows(run_query(data_dir, "FROM trips"))}
    expected = []
    for trip_id, *endpoints in reference_network.trips:
        if None in endpoints:
            continue
        origin, dest = trip_coords[trip_id][:2], trip_coords[trip_id][2:]
        centre = [(a + b) / 2 for a, b in zip(origin, dest)]
        markers = {"origin": origin, "destination": dest, "centre": centre}
        expected += [
            (trip_id, layer, 0, *coords, None, None)
            for layer, coords in markers.items()
        ]
        for layer in OBJECTIVES:
            metrics = reference_network.figures(layer, *endpoints)[:2]
            nodes = enumerate(reference_network.route(layer, *endpoints))
            expected += [
                (trip_id, layer, seq, *reference_network.positions[n], *metrics)
                for seq, n in nodes
            ]
    return expected


@runs_job(routes.route_map_layers)
def test_map_layers_and_markers_are_stored(run, data_dir, roads):
    assert_same_rows(run.result, expected_map_points(data_dir, roads))
    assert_same_rows(
        run.stored("hotspot_markers"), run_statement(data_dir, "top_hotspot_markers")
    )


@runs_job(routes.route_geojson)
def test_geojson_contains_all_map_points(run, data_dir, roads):
    def read_geojson_points(name):
        for part_file in (run.out_dir / name).glob("part-*"):
            for feature in map(json.loads, part_file.read_text().splitlines()):
                geometry = feature["geometry"]
                line_coords = (
                    geometry["coordinates"]
                    if geometry["type"] == "LineString"
                    else None
                )
                for seq, (lon, lat) in enumerate(
                    line_coords or [geometry["coordinates"]]
                ):
                    yield feature["properties"], seq, lat, lon

    points = [
        (
            props["trip_id"],
            props["layer"],
            *point,
            props.get("length_m"),
            props.get("mean_danger"),
        )
        for props, *point in read_geojson_points("trips_geojson")
    ]
    assert_same_rows(points, expected_map_points(data_dir, roads))
    markers = [
        (lat, lon, props["label"])
        for props, _, lat, lon in read_geojson_points("markers_geojson")
    ]
    expected = run_statement(data_dir, "top_hotspot_markers").select(
        ["marker_lat", "marker_lon", "label"]
    )
    assert_same_rows(markers, expected)
