"""Trip routing jobs."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import hotspot_views, map_extract
from roadrisk.operators.routing import (
    alternatives,
    baselines,
    closures,
    coverage,
    detours,
    estimates,
    matrix,
    routes,
    tradeoffs,
)
from roadrisk.operators.routing.network import RoadNetwork
from roadrisk.plans.dataset import Dataset
from roadrisk.session import run_concurrently
from roadrisk.sources import geojson
from roadrisk.sources.inputs import Inputs
from roadrisk.sources.scratch import materialize_to_parquet


def snap_trip_ends(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Snap each trip's origin and destination to the nearest road node, with no distance limit."""
    return Dataset(spark, inputs).snapped_trips


def shortest_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find the shortest path for each trip. Does not require report data."""
    return routes.shortest_routes(*Dataset(spark, inputs).routing_inputs(scored=False))


def safest_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find the path with the lowest total danger for each trip."""
    return routes.safest_routes(*Dataset(spark, inputs).routing_inputs())


def plan_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return the node sequences of each trip's shortest and safe routes."""
    network, trips = Dataset(spark, inputs).routing_inputs()
    return routes.route_nodes(trips, routes.both_routes(network, trips))


def route_metrics(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the length, mean danger and edge count of each trip's shortest and safe routes."""
    return routes.trip_metrics(*Dataset(spark, inputs).routing_inputs())


def route_danger_bins(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Bin the mean danger of both routes of each routed trip using the hotspot histogram."""
    data = Dataset(spark, inputs)
    network, trips = data.routing_inputs()
    trip_dangers = routes.trip_dangers(routes.measured_routes(network, trips), trips)
    routed_trips = materialize_to_parquet(trip_dangers.filter("found").drop("found"))
    return hotspot_views.place_on_histogram(routed_trips, data.hotspots)


def compare_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the danger reduction and the extra distance and time of each trip's safe route."""
    data = Dataset(spark, inputs)
    return routes.compare_routes(*data.routing_inputs(), data.inputs.speed_mps)


def route_benefit_summary(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Summarise the benefits and costs of safe routing by trip length."""
    data = Dataset(spark, inputs)
    return routes.benefit_summary(*data.routing_inputs(), data.inputs.speed_mps)


def route_traffic_shift(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the change in traffic per street if every trip took its safe route."""
    return routes.traffic_shift(*Dataset(spark, inputs).routing_inputs())


def route_map_layers(
    spark: SparkSession, inputs: Inputs | str, out_dir: str | None = None
) -> DataFrame:
    """Write the map layers for each trip: pins, centre, both routes and the hotspot markers."""
    data = Dataset(spark, inputs, out_dir)
    points = routes.map_layers(
        *data.routing_inputs(), data["trips"], data["road_nodes"]
    )
    data.save(
        "hotspot_markers",
        hotspot_views.hotspot_markers(data.hotspots, rules=data.rules),
    )
    return data.save("map_points", points)


def route_geojson(
    spark: SparkSession, inputs: Inputs | str, out_dir: str | None = None
) -> DataFrame:
    """Export each trip's pins and routes, and the hotspot markers, as GeoJSON for a map viewer."""
    data = Dataset(spark, inputs, out_dir)
    points = routes.map_layers(
        *data.routing_inputs(), data["trips"], data["road_nodes"]
    )
    features = materialize_to_parquet(geojson.trip_features(points))
    markers = hotspot_views.hotspot_markers(data.hotspots, rules=data.rules)
    geojson.write_features(features, data.output("trips_geojson"))
    geojson.write_features(
        geojson.marker_features(markers), data.output("markers_geojson")
    )
    return features


def blended_cost_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Route each trip on a weighted cost of distance and danger, at three risk aversion levels."""
    return tradeoffs.blended_routes(*Dataset(spark, inputs).routing_inputs())


def safest_within_detour(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find each trip's safest route that is at most 20% longer than its shortest route."""
    return detours.safest_within_detour(*Dataset(spark, inputs).routing_inputs())


def least_peak_danger_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find each trip's route with the lowest maximum edge danger, and flag hotspot-free routes."""
    return tradeoffs.least_peak_routes(*Dataset(spark, inputs).routing_inputs())


def alternative_routes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find up to three substantially different low-danger routes for each routable trip."""
    return alternatives.alternative_routes(*Dataset(spark, inputs).routing_inputs())


def approx_trip_distances(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Estimate each trip's road distance as an upper bound within 25% of the exact value."""
    return estimates.approx_distances(
        *Dataset(spark, inputs).routing_inputs(scored=False)
    )


def reachable_network(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count the nodes within three minutes of each origin, with and without hotspot edges."""
    data = Dataset(spark, inputs)
    max_distance_m = coverage.REACH_SECONDS * data.inputs.speed_mps
    return coverage.reachable_network(*data.routing_inputs(), max_distance_m)


def distance_to_hotspot(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute each road node's driving distance to the nearest hotspot edge, for early warnings."""
    data = Dataset(spark, inputs)
    return coverage.distance_to_hotspot(data.network, data["road_nodes"])


def closure_detours(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find the detour, if one exists, required when each hotspot street is closed for repair."""
    edges = Dataset(spark, inputs).scored_edges
    return closures.closure_detours(RoadNetwork(edges, closures.CLOSURE_TILING))


def place_route_matrix(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the minimum distance and danger between the centres of all connected places."""
    data = Dataset(spark, inputs)
    network, places = run_concurrently(
        spark,
        lambda: data.network,
        lambda: matrix.snap_places(data["place_boundaries"], data.node_index),
    )
    return matrix.route_matrix(network, places)


def routes_on_built_network(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Build each place's graph from the map extract and compute route costs for trips within it."""
    data = Dataset(spark, inputs)
    places = data["place_boundaries"]
    graphs, hotspots = run_concurrently(
        spark,
        lambda: map_extract.build_road_network(
            data["way_nodes"], data["map_nodes"], places
        ),
        lambda: data.hotspots,
    )
    return baselines.routes_within_places(
        *graphs, hotspots, data["trips"], places, data.rules
    )
