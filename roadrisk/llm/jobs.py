"""End-to-end jobs over a directory of corpus tables. Each reports the results of one operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    repeated_bytes,
    repeated_passages,
    secret_scan,
    toxicity,
    vector_search,
)
from roadrisk.llm.kernels.personal_spans import PATTERNS
from roadrisk.llm.personal_examples import generate_synthetic_examples
from roadrisk.sources.tables import get_input_path

QUERY_STRIDE = 100
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `pages` table."""
    return spark.read.parquet(get_input_path(data_dir, name))


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links (Jaccard 0.8, five-word shingles)."""
    return near_duplicates.jaccard_join(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training with a 20% holdout."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.top_inner_products(queries, vectors)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of duplicated 200-byte substrings."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_bytes.remove_repeated_bytes(docs, keep_first=False).select(
        "doc_id",
        "n_bytes",
        _total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack document pieces into sequences, replacing their token ids with a checksum."""
    pieces = packing.tokenize_and_split(docs).withColumn("ids", F.crc32("ids"))
    pieces = pieces.withColumnRenamed("ids", "ids_crc32")
    return packing.pack_pieces(pieces, packing.compute_num_groups(docs))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its validated pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    model = personal_data.fit_personal_data(generate_synthetic_examples(docs))
    pattern_spans = F.filter("spans", lambda span: span.found_by == "pattern")
    return _summarize_spans(
        personal_data.find_personal_data(docs, model), pattern_spans, list(PATTERNS)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 35-word passages."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        _total_span_length(F.col("spans")).alias("n_removed"),
        F.sha2(F.trim(F.regexp_replace("text", r"\s+", " ")), 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""
    detections = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return _summarize_spans(
        detections, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


def _summarize_spans(
    detections: DataFrame, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of `pattern_spans`, plus all spans as kind:start:end."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
