"""Tests for PII detection and masking. All personal data here is synthetic."""

import random
from collections import Counter

import pytest

from roadrisk.llm import jobs
from roadrisk.llm.labelled import EXAMPLE_SCHEMA
from roadrisk.llm.personal_data import (
    find_personal_data,
    fit_personal_data,
    mask_personal_data,
)
from roadrisk.llm.personal_examples import generate_synthetic_examples
from tests.llm.brute_force import listed, find_pii_matches, sha256
from tests.llm.corpora import create_documents_df


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_personal_data(
        generate_synthetic_examples(jobs.read_table(spark, sample_dir, "documents"))
    )


def test_job_reports_all_pattern_matches_and_ignores_plain_prose(
    spark, sample_dir, sample_texts
):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in sample_texts:
        spans, row = find_pii_matches(text), rows_by_id[doc_id]
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [*counts, sha256(listed(spans))]
        assert all(listed([span]) in row.spans.split(",") for span in spans)
        assert not row.spans or any(map(str.isdigit, text))


def test_untrained_model_finds_pattern_matches_in_edge_cases(spark, tangled):
    rng = random.Random(7)
    fragments = [
        "a",
        "@",
        ".",
        ".",
        "_",
        " ",
        "-",
        "+",
        "1",
        "25",
        "256",
        "007",
        "(",
        "😀",
        "x@y.z",
    ]
    fragments += ["4111 1111 1111 1111", "1.2.3", "+44 20 7946"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1000)]
    rows = [*(row for row in tangled if len(row[1] or "") < 5000), *enumerate(texts)]
    untrained_model = fit_personal_data(spark.createDataFrame([], EXAMPLE_SCHEMA))
    actual = find_personal_data(
        create_documents_df(spark, rows), untrained_model
    ).collect()
    assert Counter(
        (row.doc_id, listed(s[:3] for s in row.spans)) for row in actual
    ) == Counter((doc_id, listed(find_pii_matches(text))) for doc_id, text in rows)


def test_scans_long_character_runs_in_linear_time(spark, model):
    text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 x@y.org"
    [result] = find_personal_data(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [text[s.start : s.end] for s in result.spans if s.found_by == "pattern"] == [
        "x@y.org"
    ]


def test_tagger_detects_held_out_values(spark, tangled_docs, model):
    examples = generate_synthetic_examples(tangled_docs, count=500, seed=1).collect()
    docs_df = create_documents_df(
        spark, [(n, row.text) for n, row in enumerate(examples)]
    )
    rows = find_personal_data(docs_df, model).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    expected = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    assert len(predicted & expected) > 0.95 * max(len(expected), len(predicted))


def test_masking_changes_only_personal_data(spark, tangled, model):
    text = "Ask Dr. Ana Ruiz of 12 Elm Street, (555) 010-2345 or é.ana@b.org, by 2024-03-01."
    docs_df = create_documents_df(spark, [*tangled, (1, text)])
    masked_df = mask_personal_data(docs_df, model)
    expected = [
        *tangled,
        (1, "Ask [NAME] of [ADDRESS], [PHONE] or [EMAIL], by 2024-03-01."),
    ]
    assert masked_df.columns == docs_df.columns
    assert Counter(tuple(row[:2]) for row in masked_df.collect()) == Counter(expected)


def test_empty_input(no_docs):
    assert find_personal_data(
        no_docs, fit_personal_data(generate_synthetic_examples(no_docs, 50))
    ).isEmpty()
