import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roadrisk.llm import jobs, near_duplicates
from roadrisk.llm.kernels.set_relations import (
    PivotDeltas,
    find_candidate_entry_pairs,
    overlaps,
)
from roadrisk.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.corpora import create_documents_df, make_near_duplicate, random_words


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    actual = jobs.near_duplicate_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(cluster_by_jaccard(sample_texts))


@pytest.mark.parametrize("width, percent, family_size", [(5, 80, 7), (2, 45, 1024)])
def test_edge_cases_match_brute_force(
    tangled, tangled_docs, width, percent, family_size
):
    actual_df = jaccard_join(tangled_docs, width, percent, 20_000, family_size).drop(
        "row_key"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        cluster_by_jaccard(tangled, width, percent)
    )


def test_counts_large_cluster_without_enumerating_pairs(spark):
    words = " ".join(f"w{n}" for n in range(60))
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", f"concat('{words} ', id % 3000) AS text"
    )
    clusters_df = jaccard_join(docs_df).groupBy("component_id", "n_links").count()
    assert clusters_df.collect() == [(0, 8999, 9000)]


def test_links_highly_similar_documents_without_pairwise_comparison(spark, monkeypatch):
    original_family_pairs = near_duplicates._family_pairs
    captured_dfs = []

    def spy_family_pairs(*args):
        captured_dfs.append(original_family_pairs(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_family_pairs", spy_family_pairs)
    words_expr = "transform(sequence(0, 199), n -> if(n = id % 200, concat('x', id), concat('w', n)))"
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    clusters_df = (
        jaccard_join(docs_df, family_size=50).groupBy("component_id", "n_links").count()
    )
    assert clusters_df.collect() == [(0, 5999, 6000)]
    # Without pruning, the 120 families would produce over 7,000 pairs.
    assert captured_dfs[0].count() < 20


def test_near_duplicates_of_varying_similarity_match_brute_force(spark):
    rng = random.Random(3)
    original = random_words(rng, 130)
    versions = [
        make_near_duplicate(rng, original, num_edits) for num_edits in (0, 1, 3, 6)
    ]
    edit_counts = [0, 0, *[1] * 50, *[2] * 8, 3, 4, 9]
    texts = [
        " ".join(make_near_duplicate(rng, version, n))
        for version in versions
        for n in edit_counts
    ]
    rows = list(enumerate(texts + texts[::9]))
    actual_df = jaccard_join(create_documents_df(spark, rows), family_size=12).drop(
        "row_key"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(cluster_by_jaccard(rows))


def test_similarity_threshold_is_inclusive(spark):
    sizes = {1: 100, 2: 80, 3: 63}
    rows = [
        (doc_id, " ".join(map(str, range(size + 4)))) for doc_id, size in sizes.items()
    ]
    actual = (
        jaccard_join(create_documents_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == {1: 1, 2: 1, 3: 3}


def test_keeps_one_row_per_cluster_and_preserves_columns(tangled, tangled_docs):
    deduplicated_df = drop_near_duplicates(tangled_docs)
    representatives = {
        row
        for row, cluster in zip(tangled, cluster_by_jaccard(tangled))
        if row[0] == cluster[2]
    }
    assert deduplicated_df.columns == tangled_docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(representatives)


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_pruning_keeps_all_candidate_pairs():
    rng = np.random.default_rng(1)
    entries = np.stack(
        [rng.integers(*bounds, 300) for bounds in ((0, 4), (40, 60), (30, 70))]
    )
    shingle, size, max_match_size = entries[
        :, np.lexsort((-entries[2], entries[1], entries[0]))
    ]
    actual = np.concatenate(
        list(find_candidate_entry_pairs(shingle, size, max_match_size)), axis=1
    )
    assert sorted(zip(actual[1], actual[0])) == [
        (a, b)
        for a, b in combinations(range(300), 2)
        if shingle[a] == shingle[b]
        and size[a] <= max_match_size[b]
        and size[b] <= max_match_size[a]
    ]


def test_overlaps_from_pivot_deltas_match_intersection_sizes():
    rng = np.random.default_rng(2)
    left, right = (
        [np.flatnonzero(rng.random(20_000) < 0.5) for _ in range(n)] for n in (4, 6)
    )
    families = (
        PivotDeltas(
            sets[0].tobytes(),
            [np.setxor1d(sets[0], member).tobytes() for member in sets],
        )
        for sets in (left, right)
    )
    assert overlaps(*families).tolist() == [
        [np.isin(a, b).sum() for b in right] for a in left
    ]
