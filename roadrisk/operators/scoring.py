"""Score road network edges using hotspot danger scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.grid import cell_index_columns, site_index_columns
from roadrisk.functions.labels import primary_road_class
from roadrisk.functions.numbers import to_scaled_integer
from roadrisk.operators.joins import skewed_join
from roadrisk.operators.spatial.lines import cells_along, nearest_line
from roadrisk.schemas import CELL_KEY, EDGE_ENDPOINT_COLUMNS, EDGE_KEY, SITE_KEY
from roadrisk.settings import DANGER_EPSILON, DEFAULT_RULES, RiskRules

END_POSITION_COLUMNS = ["u_lat", "u_lon", "v_lat", "v_lon"]
SCORED_EDGE_COLUMNS = [*EDGE_KEY, "length_m", "danger_weight", "highway"]

# Lengths and dangers are summed and compared as scaled integers (millimetres and billionths).
LENGTH_UNITS = 1e3
DANGER_UNITS = 1e9

QUANTILE_PCTS = (50, 75, 90, 99)
STREET_MATCH_RADIUS_M = 30.0


def with_end_positions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the coordinates of both endpoints, dropping edges that reference an unknown node."""
    positions = nodes.select("node_id", "lat", "lon")
    for end in "uv":
        join_key = f"edge_{end}"
        edges = skewed_join(
            edges, positions.toDF(join_key, f"{end}_lat", f"{end}_lon"), [join_key]
        )
    return edges


def with_edge_midpoints(
    located_edges: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add each edge's midpoint as `lat` and `lon`, and the indices of its grid cell."""
    midpoint = {
        axis: (F.col(f"u_{axis}") + F.col(f"v_{axis}")) / 2 for axis in ("lat", "lon")
    }
    return located_edges.withColumns(midpoint).withColumns(
        cell_index_columns(rules.cell_size)
    )


def prepare_edges(
    located_edges: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add edge midpoints, keep only the primary road class and fill null lengths with 0."""
    return with_edge_midpoints(located_edges, rules).withColumns(
        {
            "length_m": F.coalesce("length_m", F.lit(0.0)),
            "highway": primary_road_class("highway"),
        }
    )


def with_danger(
    df: DataFrame, hotspots: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add the `danger_weight` of each row's grid cell and an `in_hotspot` flag."""
    score = F.col("cell_danger_score")
    danger = F.coalesce(score, F.lit(rules.base_danger)) + DANGER_EPSILON
    return (
        df.join(hotspots.select(*CELL_KEY, score), CELL_KEY, "left")
        .withColumns({"danger_weight": danger, "in_hotspot": score.isNotNull()})
        .drop("cell_danger_score")
    )


def score_edges(
    edges: DataFrame,
    nodes: DataFrame,
    hotspots: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each edge the danger weight of the grid cell containing its midpoint.

    In addition to `SCORED_EDGE_COLUMNS`, the result includes the coordinates, cell indices and
    `in_hotspot`, which are needed for routing and for reporting by place and road class.
    """
    return with_danger(
        prepare_edges(with_end_positions(edges, nodes), rules), hotspots, rules
    )


def deduplicate_parallel_edges(
    edges: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Keep the shortest edge per ordered endpoint pair, breaking ties by lowest `edge_key`."""
    shortest = F.min(F.struct("length_m", "edge_key", *extra_columns)).alias("best")
    return (
        edges.groupBy(EDGE_ENDPOINT_COLUMNS)
        .agg(shortest)
        .select(*EDGE_ENDPOINT_COLUMNS, "best.*")
    )


def find_changed_edges(
    scored_edges: DataFrame, hotspots: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return edges whose danger changes under new hotspots, with `old_danger` and `change_kind`.

    Reuses the stored cell indices to avoid joining the nodes again.
    """
    previous = scored_edges.withColumnsRenamed(
        {"danger_weight": "old_danger", "in_hotspot": "was_hot"}
    )
    old, new = (
        to_scaled_integer(name, DANGER_UNITS)
        for name in ("old_danger", "danger_weight")
    )
    change_kind = F.when(~F.col("was_hot"), "entered").when(
        ~F.col("in_hotspot"), "left"
    )
    return (
        with_danger(previous, hotspots, rules)
        .filter(old != new)
        .withColumn("change_kind", change_kind.otherwise("rescored"))
        .drop("was_hot")
    )


def compute_network_stats(nodes: DataFrame, scored_edges: DataFrame) -> DataFrame:
    """Return a single row with the counts of nodes, scored edges and hotspot edges."""
    edge_counts = scored_edges.agg(
        F.count("*").alias("edge_count"), F.count_if("in_hotspot").alias("mapped_edges")
    )
    return edge_counts.select(nodes.agg(F.count("*")).scalar().alias("node_count"), "*")


def aggregate_danger_by_road_class(scored_edges: DataFrame) -> DataFrame:
    """Compute edge counts, kilometres, and mean and length-weighted danger per road class."""
    exposure = F.sum(F.col("danger_weight") * F.col("length_m"))
    return scored_edges.groupBy("highway").agg(
        F.count("*").alias("edge_count"),
        F.count_if("in_hotspot").alias("hotspot_edges"),
        (F.sum("length_m") / 1000).alias("road_km"),
        F.avg("danger_weight").alias("mean_danger"),
        F.try_divide(exposure, F.sum("length_m")).alias("length_weighted_danger"),
    )


def compute_danger_quantiles(
    scored_edges: DataFrame,
    percentiles: Sequence[int] = QUANTILE_PCTS,
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate danger and length quantiles per road class.

    The relative rank error is at most 1/`accuracy`.
    """
    fractions = [pct / 100 for pct in percentiles]
    measures = ["danger_weight", "length_m"]
    class_stats = scored_edges.groupBy("highway").agg(
        F.count("*").alias("edge_count"),
        F.lit(list(percentiles)).alias("quantile_pct"),
        *[
            F.percentile_approx(name, fractions, accuracy).alias(name)
            for name in measures
        ],
    )
    quantiles = F.inline(F.arrays_zip("quantile_pct", *measures))
    return class_stats.select("highway", "edge_count", quantiles).select(
        "highway", "quantile_pct", "edge_count", *measures
    )


def score_along_line(
    scored_edges: DataFrame, hotspots: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return each edge's midpoint danger and the exact weighted mean over the cells it crosses."""
    lines = scored_edges.selectExpr(
        *EDGE_KEY, *END_POSITION_COLUMNS, "danger_weight AS midpoint_danger"
    )
    return (
        with_danger(cells_along(lines, rules.cell_size), hotspots, rules)
        .groupBy(*EDGE_KEY, "midpoint_danger")
        .agg(F.sum(F.col("share") * F.col("danger_weight")).alias("line_danger"))
    )


def match_reports_to_roads(
    clean_reports: DataFrame,
    edges: DataFrame,
    nodes: DataFrame,
    radius_m: float = STREET_MATCH_RADIUS_M,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Match each clean report to the nearest street within `radius_m`.

    Streets are identified by their endpoints, ordered so that `node_a` < `node_b`.
    """
    street_key = ["node_a", "node_b"]
    node_pairs = (
        edges.filter(F.col("edge_u") != F.col("edge_v"))
        .select(
            F.least(*EDGE_ENDPOINT_COLUMNS).alias("edge_u"),
            F.greatest(*EDGE_ENDPOINT_COLUMNS).alias("edge_v"),
        )
        .distinct()
    )
    streets = with_end_positions(node_pairs, nodes).withColumnsRenamed(
        dict(zip(EDGE_ENDPOINT_COLUMNS, street_key))
    )
    return (
        clean_reports.join(
            nearest_line(clean_reports, streets, street_key, radius_m),
            ["lat", "lon"],
            "left",
        )
        .withColumns(site_index_columns(rules.site_size))
        .select(*SITE_KEY, "report_id", *street_key, "distance_m")
    )
