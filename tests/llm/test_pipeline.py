from collections import Counter

import corpus_pipeline
from roadrisk.llm.corpus import materialize_and_clean_shuffles
from roadrisk.llm.jobs import read_table
from tests.llm.brute_force import (
    cluster_by_jaccard,
    find_contamination,
    find_pii_matches,
)
from tests.llm.corpora import read_texts


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    schemas = {
        "labels": "doc_id bigint, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, sample_dir):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_and_clean_shuffles(stage(spark, stage_dfs[-1], sample_dir))
        )
    *document_dfs, pieces_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    raw, non_toxic, deduplicated, decontaminated, masked = (
        dict(df.select("doc_id", "text").collect()) for df in document_dfs
    )

    labels = read_table(spark, sample_dir, "labels").collect()
    outcomes = Counter(
        (row.toxic, row.doc_id in non_toxic) for row in labels if raw[row.doc_id]
    )
    assert outcomes[1, True] < 0.3 * outcomes[1, False]
    assert outcomes[0, False] < 0.02 * outcomes[0, True]
    assert deduplicated.keys() == {
        cluster[2] for cluster in cluster_by_jaccard(list(non_toxic.items()))
    }
    contaminated_ids = {
        leak[0]
        for leak in find_contamination(
            deduplicated.items(), read_texts(sample_dir, "benchmark")
        )
    }
    assert (
        contaminated_ids
        and decontaminated.keys() == deduplicated.keys() - contaminated_ids
    )
    assert any(map(find_pii_matches, decontaminated.values()))
    assert masked.keys() == decontaminated.keys() and not any(
        map(find_pii_matches, masked.values())
    )
    assert document_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert {row.doc_id for row in pieces_df.select("doc_id").collect()} == masked.keys()


def test_pipeline_handles_edge_cases(spark, tmp_path, tangled, tangled_docs):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, tangled_docs))
    assert {row.doc_id for row in pieces_df.collect()} == {
        cluster[2] for cluster in cluster_by_jaccard(tangled)
    }


def test_empty_input(spark, tmp_path, no_docs):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_docs)).isEmpty()
