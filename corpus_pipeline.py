"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve their input
columns, including any extra ones. Null and empty texts pass every filter and are packed as a
single end-of-text token. An empty input table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import decontamination, near_duplicates, personal_data, toxicity
from roadrisk.llm.corpus import materialize_and_clean_shuffles
from roadrisk.llm.jobs import is_held_out, read_table
from roadrisk.llm.packing import tokenize_and_split, compute_num_groups, pack_pieces
from roadrisk.llm.personal_examples import generate_synthetic_examples


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute `n_chars`."""
    model = personal_data.fit_personal_data(generate_synthetic_examples(docs))
    masked = personal_data.mask_personal_data(docs, model)
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with token `ids` and sequence position."""
    packed = pack_pieces(tokenize_and_split(docs), compute_num_groups(docs))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
