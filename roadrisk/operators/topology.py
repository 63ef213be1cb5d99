"""Road graph topology: data quality checks and connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.grid import cell_index
from roadrisk.operators.graph.components import connected_components
from roadrisk.operators.scoring import with_end_positions
from roadrisk.schemas import EDGE_ENDPOINT_COLUMNS
from roadrisk.sources.scratch import materialize

_LOCALITY_CELL_DEG = 0.25


def spatial_partition_key(lat: str, lon: str) -> list[Column]:
    """Return town-sized grid cell indices, used to co-locate nearby edges in one partition."""
    return [cell_index(lat, _LOCALITY_CELL_DEG), cell_index(lon, _LOCALITY_CELL_DEG)]


def find_largest_components(
    node_components: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the `component` with the most nodes per group, breaking ties by lowest node ID."""
    sizes = node_components.groupBy(*group_columns, "component").agg(
        F.count("*").alias("nodes"), F.min("node_id").alias("lowest")
    )
    largest = F.min(F.struct(-F.col("nodes"), "lowest", "component"))
    return sizes.groupBy(*group_columns).agg(largest["component"].alias("component"))


def extract_largest_component(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of the largest weakly connected component."""
    links = with_end_positions(edges, nodes).withColumnsRenamed(
        {"edge_u": "a", "edge_v": "b"}
    )
    labels = connected_components(links, near=spatial_partition_key("u_lat", "u_lon"))
    node_components = materialize(
        nodes.join(labels.toDF("node_id", "component"), "node_id", "left").withColumn(
            "component", F.coalesce("component", "node_id")
        )
    )
    largest_id = find_largest_components(node_components).first()["component"]
    retained_nodes = node_components.filter(
        F.col("component") == F.lit(largest_id)
    ).drop("component")
    return retained_nodes, with_end_positions(edges, retained_nodes).select(
        edges.columns
    )


def with_out_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `out_edges`, the number of edges that start at each node."""
    degrees = edges.groupBy("edge_u").count().toDF("node_id", "out_edges")
    return nodes.join(degrees, "node_id", "left").fillna(0, ["out_edges"])


def audit_network(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count data quality issues that can affect routing, with one `item_count` per `finding`."""
    node_ids = nodes.select("node_id", F.lit(True).alias("known"))
    for end in "uv":
        edges = edges.join(
            node_ids.toDF(f"edge_{end}", f"knows_{end}"), f"edge_{end}", "left"
        )
    # One row per node pair, with edge counts by direction: `up` is low to high ID, `down` the reverse.
    streets = materialize(
        edges.groupBy(
            F.least(*EDGE_ENDPOINT_COLUMNS).alias("low"),
            F.greatest(*EDGE_ENDPOINT_COLUMNS).alias("high"),
            F.expr("(knows_u AND knows_v) IS NOT NULL AS known"),
        ).agg(
            F.expr("count_if(edge_u <= edge_v) AS up"),
            F.expr("count_if(edge_u > edge_v) AS down"),
            F.expr("count_if(coalesce(length_m, 0) = 0) AS no_length"),
            F.expr("count_if(get(highway, 0) IS NULL) AS no_class"),
        )
    )
    edge_findings = streets.selectExpr(
        "sum(up + down) FILTER (WHERE NOT known) AS unknown_end",
        "sum(up) FILTER (WHERE known AND low = high) AS loop",
        "sum(greatest(up - 1, 0) + greatest(down - 1, 0)) FILTER (WHERE known) AS parallel",
        "sum(up + down) FILTER (WHERE known AND low < high AND least(up, down) = 0) AS one_way",
        "sum(no_length) FILTER (WHERE known) AS no_length",
        "sum(no_class) FILTER (WHERE known) AS no_class",
    )
    node_findings = (
        streets.filter("known AND low < high")
        .selectExpr(
            "stack(2, low, up, down, high, down, up) AS (node_id, exits, entries)"
        )
        .unionByName(nodes.selectExpr("node_id", "0 AS exits", "0 AS entries"))
        .groupBy("node_id")
        .agg(F.sum("exits").alias("exits"), F.sum("entries").alias("entries"))
        .selectExpr(
            "count_if(entries = 0 AND exits = 0) AS isolated",
            "count_if(entries > 0 AND exits = 0) AS no_exit",
            "count_if(entries = 0 AND exits > 0) AS no_entry",
        )
    )
    edge_summary, node_summary = (
        counts.unpivot([], None, "finding", "item_count")
        for counts in (edge_findings, node_findings)
    )
    return edge_summary.unionByName(node_summary).fillna(0)
