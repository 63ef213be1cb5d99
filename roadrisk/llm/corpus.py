"""Shared utilities for operators on document tables."""

import math
import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.kernels.arrays import chunk_row_ranges, unpack_binary
from roadrisk.sources.scratch import materialize_to_parquet

# Approximate amount of text per kernel call, chosen to keep the arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

_PARTITIONS_PER_TASK = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with the replacement character substituted for invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Build a compact row key from the id and text hash, since ids may be null or duplicated."""
    return F.concat_ws(":", doc_id(), F.xxhash64(text_or_empty())).alias("row_key")


def split_batch(batch: pa.RecordBatch, column: str = "text") -> list[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about `CHUNK_BYTES` in `column`."""
    return [
        batch[start:end]
        for start, end in chunk_row_ranges(unpack_binary(batch[column])[1], CHUNK_BYTES)
    ]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `kernel` to the `text` column in chunks, using an Arrow UDF."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = split_batch(pa.record_batch({"text": texts}))
        return pa.concat_arrays(
            [kernel(chunk["text"]) for chunk in chunks] or [kernel(texts)]
        )

    return apply(valid_utf8_text())


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Compute how many partitions of at most `max_partition_size` to split `total_size` into.

    Small inputs use partitions up to 32 times smaller, as needed to fill the shuffle partitions.
    """
    min_partitions = min(
        get_shuffle_partitions(spark), 32 * total_size // max_partition_size
    )
    return max(1, math.ceil(total_size / max_partition_size), min_partitions)


def group_by_partition(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group rows by `partition_col`, assigning groups to tasks round-robin to avoid hash skew."""
    num_tasks = min(
        num_partitions,
        max(
            get_shuffle_partitions(df.sparkSession),
            num_partitions // _PARTITIONS_PER_TASK,
        ),
    )
    return df.repartitionById(num_tasks, partition_col).groupBy(partition_col)


def bounded_sample(
    df: DataFrame, hash_col: Column, sample_size: int, population_size: int
) -> DataFrame:
    """Return up to `sample_size` rows with the lowest 64-bit `hash_col` values, in hash order.

    Hashes very unlikely to be selected among `population_size` rows are filtered out first.
    Otherwise every task would send its own top `sample_size` rows to a single node.
    """
    threshold = (
        min((4 * sample_size + 100) * 2**64 // max(population_size, 1), 2**64 - 1)
        - 2**63
    )
    return df.filter(hash_col <= threshold).orderBy(hash_col).limit(sample_size)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and have Spark delete its shuffle files.

    These files are as large as the corpus and would otherwise remain until the next garbage
    collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
