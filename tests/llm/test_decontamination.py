import random
from collections import Counter

import pytest

from roadrisk.llm import jobs
from roadrisk.llm.decontamination import LeakRules, drop_leaks, find_leaks
from roadrisk.llm.kernels.containment import max_bin_width
from tests.llm.brute_force import find_contamination, split_words
from tests.llm.corpora import make_near_duplicate, random_words, read_texts

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def items(tangled):
    """Benchmark items of 5 to 300 words, sampled from the documents and edited to fall near the threshold."""
    rng = random.Random(3)
    sources = sorted((split_words(text) for _, text in tangled), key=len)[-6:]
    texts = [None, "", "?!", "two words", "never seen", " ".join(random_words(rng, 30))]
    for size in (5, 6, 9, 14, 30, 60, 300) * 12:
        start = rng.randrange(len(source := rng.choice(sources)) - 5)
        texts.append(
            ", ".join(
                make_near_duplicate(
                    rng, source[start : start + size], rng.randint(0, 2)
                )
            )
        )
    return [*enumerate(texts), (3, texts[3]), (None, texts[3].upper())]


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = find_contamination(sample_texts, read_texts(sample_dir, "benchmark"))
    actual = jobs.benchmark_leaks(spark, sample_dir).collect()
    assert expected and Counter(tuple(row[:4]) for row in actual) == Counter(expected)


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(min_percent=50, block_bytes=20_000)]
)
def test_edge_cases_match_brute_force(spark, tangled, tangled_docs, items, rules):
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    expected = find_contamination(tangled, items, rules.min_percent)
    actual = find_leaks(tangled_docs, benchmark_df, rules).collect()
    assert Counter(tuple(row[:4]) for row in actual) == Counter(expected)

    indexed_texts = [(n, text) for n, (_, text) in enumerate(tangled)]
    contaminated_indices = {
        leak[0] for leak in find_contamination(indexed_texts, items, rules.min_percent)
    }
    clean_df = drop_leaks(tangled_docs, benchmark_df, rules)
    assert clean_df.columns == tangled_docs.columns
    assert Counter(tuple(row[:2]) for row in clean_df.collect()) == Counter(
        row for n, row in enumerate(tangled) if n not in contaminated_indices
    )


def test_empty_tables(spark, tangled_docs, no_docs, items):
    assert find_leaks(no_docs, spark.createDataFrame(items, ITEM_SCHEMA)).isEmpty()
    assert find_leaks(tangled_docs, spark.createDataFrame([], ITEM_SCHEMA)).isEmpty()


def test_max_bin_width_shrinks_with_documents_and_grows_with_items():
    assert (
        max_bin_width(8, 2**16, 1e-9)
        < max_bin_width(8, 2**8, 1e-9)
        < max_bin_width(100, 2**8, 1e-9)
    )
