"""Exact maximum inner product search (MIPS) using cover trees over both queries and data."""

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.corpus import get_shuffle_partitions
from roadrisk.llm.kernels.arrays import Batches
from roadrisk.llm.kernels.cover_trees import CoverTree, TopKSearch

VECTORS_PER_TREE = 2048
QUERIES_PER_TREE = 8192


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and each `embedding` as the integer `vector` floor(scale * x).

    Integer components make scores exact. Rows are dropped if the id or embedding is null, if any
    component is null or not finite, or if the norm is so large that inner products could overflow
    64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    ).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    vectors_per_tree: int = VECTORS_PER_TREE,
    queries_per_tree: int = QUERIES_PER_TREE,
) -> DataFrame:
    """Return each query's top `k` matches in `data`: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs must come from `quantize` and are indexed in blocks. Each task searches one query
    tree against one split of the data trees, pruning node pairs whose covering radii show they
    cannot reach the lowest k-th score among the node's queries. Per-split results are then merged.

    Ties are broken by lower id. A query never matches its own id, and returns fewer than `k` rows
    if there are too few candidates. Duplicate ids keep the lexicographically smallest vector.
    Shorter vectors, including empty ones, are zero-padded. If either input is empty, so is the
    result.
    """
    query_trees, num_query_blocks, query_dim = _build_cover_trees(
        queries, queries_per_tree
    )
    data_trees, num_data_blocks, data_dim = _build_cover_trees(data, vectors_per_tree)
    dim = max(query_dim, data_dim)
    num_partitions = get_shuffle_partitions(data.sparkSession)
    num_splits = min(num_data_blocks, math.ceil(num_partitions / num_query_blocks))

    def search_partition(batches: Batches) -> Batches:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, trees in groupby(rows, itemgetter("block", "share")):
            if not (first_row := next(trees))["is_data"]:
                top_k = TopKSearch(CoverTree.from_bytes(first_row["tree"], dim), k)
                for row in trees:
                    top_k.visit(CoverTree.from_bytes(row["tree"], dim))
                yield pa.record_batch(top_k.best())

    replicated_queries = query_trees.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(num_splits - 1))),
        F.lit(False),
        "tree",
    )
    replicated_data = data_trees.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1))),
        F.col("block") % num_splits,
        F.lit(True),
        "tree",
    )
    candidates = (
        replicated_queries.union(replicated_data)
        .toDF("block", "share", "is_data", "tree")
        .repartition(num_partitions, "block", "share")
        .sortWithinPartitions("block", "share", "is_data")
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _build_cover_trees(
    vectors: DataFrame, vectors_per_tree: int
) -> tuple[DataFrame, int, int]:
    """Return one `tree` per non-empty `block`, the number of blocks and the maximum dimension."""
    num_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(1, math.ceil(num_vectors / vectors_per_tree))
    deduplicated = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    with_block = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    trees = with_block.groupBy("block").applyInArrow(_tree, "block bigint, tree binary")
    return trees, num_blocks, max_dim or 0


def _tree(block: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    value_mask = np.arange(lengths.max()) < lengths[:, None]
    points = np.zeros(value_mask.shape, np.int64)
    points[value_mask] = pc.list_flatten(block["vector"]).to_numpy()
    tree = CoverTree.build(block["vec_id"].to_numpy(), points)
    return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})
