import os
import random
import zlib
from collections import Counter

import pytest

from roadrisk.llm import jobs
from roadrisk.llm.labelled import EXAMPLE_SCHEMA
from roadrisk.llm.toxicity import drop_toxic, fit_tagger, fit_toxicity, score_toxicity
from tests.llm.corpora import create_documents_df, random_words

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ("blorp", "gnarfish", "züzzle")
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(6), []
    for doc_id in range(600):
        words = random_words(rng, rng.randint(5, 200))
        for _ in range(0 if doc_id % 6 else 2 + len(words) // 60):
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
    # Many near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [
        (6000 + 6 * n, f"{n} blorp quiet meadow under willows blorp") for n in range(40)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    docs_df = create_documents_df(spark, [*rows, (1, None), rows[0]])
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_job_classifies_held_out_documents_accurately(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    rows = jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 0] < 0.1 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_span_offsets_match_toxic_words(spark, model):
    text = "😀 " + "Ré kato " * 30_000 + "BLORP! mi da, züzzle gnarfish."
    [result] = score_toxicity(create_documents_df(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in result.spans] == [
        "BLORP",
        "züzzle gnarfish",
    ]


def test_drop_toxic_keeps_non_toxic_edge_cases(spark, tangled, model):
    non_toxic_rows = [*tangled, (1, "quiet meadow under willows")]
    docs_df = create_documents_df(spark, [*non_toxic_rows, (2, "mi Blorp ka gnarfish")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(tuple(row[:2]) for row in filtered_df.collect()) == Counter(
        non_toxic_rows
    )


def test_tagger_learns_from_labelled_spans(spark):
    examples = [(f"a blorp is {n}", [("toxic", 2, 7)]) for n in range(3000)] + [
        (None, [None])
    ]
    model = fit_tagger(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
    [result] = score_toxicity(
        create_documents_df(spark, [(1, "is a blorp")]), model
    ).collect()
    assert result.spans == [("toxic", 5, 10)]


def test_empty_tables(spark, tangled_docs, no_docs):
    untrained_model = fit_toxicity(
        tangled_docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert all(
        0 < row.score < 0.1
        for row in score_toxicity(tangled_docs, untrained_model).collect()
    )
    assert score_toxicity(no_docs, untrained_model).isEmpty()
