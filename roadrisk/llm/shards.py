"""Partition a corpus into task-sized shards for operators that compare across all documents."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import (
    group_by_partition,
    doc_id,
    compute_num_partitions,
    row_key,
    text_or_empty,
)
from roadrisk.llm.kernels import census

SHARD_BYTES = 4 << 20

FrequencyLookup = Callable[[np.ndarray], np.ndarray]

_BYTES_PER_ROW = 64
_COUNTS = "shard int, bucket int, keys binary, counts binary"


class Shards:
    """The rows of `docs`, hash-partitioned by id and text so duplicate texts also spread evenly.

    Kernels always receive a shard's `doc_id`, `text` and `row_key` in the same order. A shard id
    and an offset into its concatenated texts are therefore stable across passes and task retries.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        rows = docs.select(doc_id(), text_or_empty(), row_key())
        total_bytes = (
            rows.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        self._count = compute_num_partitions(
            docs.sparkSession, total_bytes, shard_bytes
        )
        shard_id = F.pmod(F.xxhash64("row_key"), self._count).cast("int")
        self._shards = group_by_partition(
            rows.withColumn("shard", shard_id), "shard", self._count
        )

    def map_with_notes(
        self,
        side_input: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the shards with `side_input` on `shard` and apply `kernel` to each pair."""

        def apply_kernel(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return kernel(_sort_by_row_key(rows), side_rows)

        cogrouped = self._shards.cogroup(
            group_by_partition(side_input, "shard", self._count)
        )
        return cogrouped.applyInArrow(apply_kernel, schema)

    def map_with_census(
        self,
        fingerprints: Callable[[pa.Table], np.ndarray],
        kernel: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `kernel` to each shard with a lookup of corpus-wide counts of its `fingerprints`.

        Each shard pre-aggregates its fingerprints and receives global counts only for those that
        repeat, so a fingerprint costs one entry per shard regardless of its frequency.
        """
        num_buckets = self._count

        def count_fingerprints(rows: pa.Table) -> pa.Table:
            counts = census.count_shard_fingerprints(
                fingerprints(_sort_by_row_key(rows)), num_buckets
            )
            return counts.add_column(
                0, "shard", pa.repeat(rows["shard"][0], len(counts))
            )

        def apply_kernel(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
            return kernel(
                rows, partial(census.lookup_frequencies, global_counts, num_buckets)
            )

        shard_counts = self._shards.applyInArrow(count_fingerprints, _COUNTS)
        global_counts = group_by_partition(
            shard_counts, "bucket", num_buckets
        ).applyInArrow(census.merge_bucket_counts, _COUNTS)
        return self.map_with_notes(global_counts, apply_kernel, schema)


def _sort_by_row_key(rows: pa.Table) -> pa.Table:
    return rows.sort_by("row_key")
