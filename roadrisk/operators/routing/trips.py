"""Snapping trips to network nodes and joining routing results back to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.joins import skewed_join
from roadrisk.operators.routing.network import NODE_PAIR_KEY
from roadrisk.operators.spatial.nearest import NodeIndex
from roadrisk.sources.scratch import materialize

_UNPIVOT_ENDPOINTS_EXPR = "stack(2, 'origin', origin_lat, origin_lon, 'dest', dest_lat, dest_lon) AS (trip_end, lat, lon)"


def unpivot_trip_endpoints(
    trips: DataFrame, id_cols: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Unpivot each trip into two rows of `lat` and `lon`, with `trip_end` 'origin' or 'dest'."""
    return trips.selectExpr(*id_cols, _UNPIVOT_ENDPOINTS_EXPR)


def snap_trips(
    trips: DataFrame, index: NodeIndex, key: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return the nearest node and its distance for each trip endpoint, or null if it is invalid."""
    pivot_aggs = [
        F.max(F.when(F.col("trip_end") == endpoint, F.col(source_col))).alias(
            f"{endpoint}_{suffix}"
        )
        for endpoint in ("origin", "dest")
        for source_col, suffix in (("node_id", "node"), ("distance_m", "distance_m"))
    ]
    return materialize(
        index.snap(unpivot_trip_endpoints(trips, key)).groupBy(*key).agg(*pivot_aggs)
    )


def get_distinct_node_pairs(snapped_trips: DataFrame) -> DataFrame:
    """Return the distinct origin-destination node pairs, so that each pair is routed only once."""
    return snapped_trips.select(NODE_PAIR_KEY).dropna().distinct()


def join_results_to_trips(
    snapped_trips: DataFrame, results: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join routing results to trips by node pair, and flag matches in `found`.

    Unmatched trips are filled with zeros, false and an empty node list.
    """
    join_key = [*NODE_PAIR_KEY, *extra_join_keys]
    value_cols = [name for name in results.columns if name not in join_key]
    joined = skewed_join(
        snapped_trips, results.withColumn("found", F.lit(True)), join_key, "left"
    )
    if "node_ids" in value_cols:
        joined = joined.withColumn("node_ids", F.coalesce("node_ids", F.array()))
    trip_results = joined.select("trip_id", *extra_join_keys, "found", *value_cols)
    return trip_results.fillna(0, value_cols).fillna(False, ["found", *value_cols])
