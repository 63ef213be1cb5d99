"""Tests for secret scanning. All credentials here are fake."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadrisk.llm import jobs
from roadrisk.llm.secret_scan import max_window_entropy, scan_secrets
from tests.llm.brute_force import listed, find_secret_matches, sha256
from tests.llm.corpora import create_documents_df

RANDOM_KEY = "q8Zr3LmX0vT7bKd2Yw9HsN4fJc6PgA1u"


def spans_by_id(docs_df, **options):
    return {row.doc_id: row.spans for row in scan_secrets(docs_df, **options).collect()}


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    rows_by_id = {
        row.doc_id: row for row in jobs.secret_spans(spark, sample_dir).collect()
    }
    for doc_id, text in sample_texts:
        spans = find_secret_matches(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(rows_by_id[doc_id][1:5]) == [*counts, sha256(listed(spans))]
        assert set(listed(spans).split(",")) <= set(rows_by_id[doc_id].spans.split(","))


def test_detects_known_patterns_in_edge_cases(spark, tangled):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "é",
        "AKIA",
        "X9" * 4,
    ]
    fragments += ["deadbeef", "0f", "\n", "secret=", "/"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [*tangled, *enumerate(texts), (-1, "é 00ff00ff00ff00ff" * 5000)]
    actual = scan_secrets(create_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, listed(span[:3] for span in row.spans if span.bits is None))
        for row in actual
    ) == Counter((doc_id, listed(find_secret_matches(text))) for doc_id, text in rows)


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(5)
    alphabet = string.ascii_letters
    texts = [
        "".join(rng.choices(alphabet[: n % 50 + 1], k=5 + 3 * n)) for n in range(80)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    for text, max_entropy in docs_df.select(
        "text", max_window_entropy(F.col("text"), alphabet, 12)
    ).collect():
        windows = [text[start : start + 12] for start in range(len(text) - 11)]
        assert max_entropy == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-9
        )


def test_detects_high_entropy_strings_despite_padding(spark):
    actual = spans_by_id(
        create_documents_df(spark, [(1, f"é {'0' * 300}{RANDOM_KEY}."), (2, "Z1" * 40)])
    )
    assert [span[:3] for span in actual[1]] == [
        ("hex", 2, 302),
        ("entropy_base64", 2, 334),
    ]
    assert actual[2] == []


def test_allow_list_suppresses_only_entropy_findings(spark):
    allowed_texts = [
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "TheQuickBrownFoxJumpsOverLazyDog",
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*allowed_texts, f"token={allowed_texts[1]}"]))
    )
    assert all(spans_by_id(docs_df, allow_list=()).values())
    kinds = {
        doc_id: [span.kind for span in spans]
        for doc_id, spans in spans_by_id(docs_df).items()
    }
    assert kinds == {0: [], 1: [], 2: [], 3: ["assign"]}


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    jobs.secret_spans(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input(no_docs):
    assert scan_secrets(no_docs).isEmpty()
