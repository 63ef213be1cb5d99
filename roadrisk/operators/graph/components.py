"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.graph.kernels import merging
from roadrisk.sources.scratch import store_with

LINKS_PER_BATCH = 2_000_000


def connected_components(
    edges: DataFrame,
    near: Sequence[Column] = (),
    links_per_batch: int = LINKS_PER_BATCH,
) -> DataFrame:
    """Label each node (`member`) of undirected edges `a`, `b` with its `component`'s minimum id.

    Each task computes local components over bounded batches of edges. Local components that share
    a node become the nodes of a much smaller graph, and the process repeats until none overlap.
    The number of iterations is logarithmic in component size, regardless of diameter.

    `near` optionally gives locality keys, such as coarse grid cells. Edges with the same key are
    colocated in the first iteration, which leaves little work for later ones.
    """
    if near:
        edges = edges.select("a", "b", F.xxhash64(*near).alias("near"))
    else:
        edges = _symmetrize_links(edges)
    levels = []
    while True:
        # Sort on all columns so a retried task gets the same batches and local components.
        local_components = (
            edges.hint("rebalance", "near")
            .sortWithinPartitions("near", "a", "b")
            .select("a", "b")
            .mapInArrow(
                merging.make_link_merger(links_per_batch), "member bigint, piece bigint"
            )
        )
        # A node has at most one local component per batch, so the set stays small even for hubs.
        nodes, shared_node_count = store_with(
            local_components.groupBy("member").agg(
                F.collect_set("piece").alias("pieces")
            ),
            F.count_if(F.size("pieces") > 1),
        )
        levels.append(nodes.select("member", F.array_min("pieces").alias("component")))
        if not shared_node_count:
            break
        overlaps = nodes.select(
            F.array_min("pieces").alias("a"), F.explode("pieces").alias("b")
        )
        edges = _symmetrize_links(overlaps.filter(F.col("a") != F.col("b")).distinct())

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "member", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    """Emit each edge once per endpoint, keyed by `near`, to colocate each node's edges."""
    return edges.select("a", "b", F.explode(F.array("a", "b")).alias("near"))
