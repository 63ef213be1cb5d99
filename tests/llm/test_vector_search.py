import math

import numpy as np
import pytest

from roadrisk.llm import jobs
from roadrisk.llm.kernels.cover_trees import CoverTree, TopKSearch
from roadrisk.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import read_texts

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, query_stride, k):
    vectors = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            vector = [math.floor(1024 * x) for x in vector]
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, 8))
    return centers[rng.integers(12, size=count)] + rng.normal(0, 0.05, (count, 8))


def search(spark, rows, query_stride, k, **options):
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 vector", "2 block"
    )
    vectors_df = quantize(embeddings_df)
    top_k_df = top_inner_products(
        vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, k, **options
    )
    return sorted(map(tuple, top_k_df.collect()))


def test_job_matches_brute_force(spark, sample_dir):
    actual = sorted(map(tuple, jobs.nearest_embeddings(spark, sample_dir).collect()))
    assert actual == list(
        brute_force_top_k(read_texts(sample_dir, "embeddings"), 100, 10)
    )


def test_handles_ties_and_edge_case_vectors_across_blocks(spark):
    vectors = generate_clustered_vectors(900).tolist()
    vectors += [vectors[0]] * 200 + [
        [0.0] * 8,
        [],
        [1.0],
        [2.0] * 11,
        None,
        [1.0, None],
    ] * 3
    vectors += [[math.nan], [math.inf, 0.0], [1e30], [2.1e6, 0.001], [2.1e6, 0.002]] * 3
    rows = [
        *enumerate(vectors, -30),
        (None, [9.0]),
        (3, [-9.0, 5.0]),
        (-30, vectors[0]),
    ]
    actual = search(spark, rows, 3, 5, vectors_per_tree=300, queries_per_tree=150)
    assert actual == list(brute_force_top_k(rows, 3, 5))


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_than_k_rows(spark, count):
    rows = list(enumerate(generate_clustered_vectors(count).tolist()))
    assert search(spark, rows, 2, 10) == list(brute_force_top_k(rows, 2, 10))


def test_prunes_most_pairs_for_clustered_vectors():
    points = np.floor(1024 * generate_clustered_vectors(6000)).astype(np.int64)
    ids = np.arange(6000)
    top_k_search = TopKSearch(CoverTree.build(ids[:600], points[:600]), 10)
    top_k_search.visit(CoverTree.build(ids[600:], points[600:]))
    expected = -np.sort(-points[top_k_search.queries.ids] @ points[600:].T)[:, :10]
    assert top_k_search.best()["score"].tolist() == expected.ravel().tolist()
    assert top_k_search.scored_pairs < 0.3 * 600 * 5400
