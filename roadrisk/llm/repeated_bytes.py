"""Remove long duplicate byte substrings using suffix arrays and longest previous factors (LPF).

A suffix array over the whole corpus would not fit in one task, and is not needed. Two suffixes
that share a window of `min_bytes` also share its rarest anchor, so suffixes are partitioned by
anchor and sorted independently. They are shuffled as segments, which store the overlapping bytes
of adjacent windows only once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import materialize_and_clean_shuffles
from roadrisk.llm.kernels import windows
from roadrisk.llm.kernels.arrays import (
    Batches,
    concat_ranges,
    find_row_indices,
    build_struct_list_array,
    unpack_binary,
    rebatch_by_key,
)
from roadrisk.llm.kernels.previous_factors import (
    longest_previous_factors,
    build_suffix_array,
)
from roadrisk.llm.kernels.windows import RepeatPrefilter
from roadrisk.llm.shards import SHARD_BYTES, FrequencyLookup, Shards
from roadrisk.operators.joins import skewed_join

MIN_BYTES = 200
SUFFIXES_PER_ARRAY = 250_000

_SEGMENTS_PER_ARRAY = 512
_RANGE_SCHEMA = "shard int, first bigint, end bigint"
_SEGMENT_SCHEMA = (
    f"{_RANGE_SCHEMA}, doc_id bigint, anchor bigint, frequency bigint, content binary"
)
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>,
    kept binary"""


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    shard_bytes: int = SHARD_BYTES,
    suffixes_per_array: int = SUFFIXES_PER_ARRAY,
) -> DataFrame:
    """Remove every substring of length `min_bytes` that occurs earlier in any document.

    Occurrences are ordered by `doc_id` (nulls last), then by offset. If `keep_first` is false, the
    first occurrence is removed too. Texts are compared as UTF-8 bytes. Matches may overlap, never
    cross document boundaries, and are computed on the original input.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (start, end) and the `kept` bytes,
    which may end in the middle of a character. Null text is treated as empty. Duplicate rows match
    each other, and one of them counts as the first occurrence. Anchors with more than
    `suffixes_per_array` suffixes are split into individual windows, so suffix arrays stay bounded
    regardless of how often a passage occurs.
    """
    shards = Shards(docs, shard_bytes)
    prefilter = RepeatPrefilter(min_bytes)
    segments = materialize_and_clean_shuffles(
        shards.map_with_census(
            lambda rows: prefilter.fingerprints(unpack_binary(rows["text"])[0]),
            partial(_build_candidate_segments, prefilter),
            _SEGMENT_SCHEMA,
        )
    )

    def find_retained(batches: Batches) -> Batches:
        for group in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_ARRAY):
            yield _find_retained_ranges(group, min_bytes, keep_first)

    with_copies = segments.withColumn("copies", F.lit(1))
    skewed_anchors = materialize_and_clean_shuffles(
        _find_skewed_anchors(segments, min_bytes, suffixes_per_array)
    )
    non_skewed, skewed = (
        skewed_join(with_copies, skewed_anchors, ["anchor"], how)
        for how in ("anti", "semi")
    )
    retained_ranges = (
        _deduplicate_segments(non_skewed)
        .unionByName(
            _deduplicate_segments(
                _explode_windows(_deduplicate_segments(skewed), min_bytes)
            )
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_retained, _RANGE_SCHEMA)
    )
    all_ranges = segments.select(*retained_ranges.columns).union(
        materialize_and_clean_shuffles(retained_ranges)
    )
    return shards.map_with_notes(
        all_ranges, partial(_remove_duplicate_windows, min_bytes), _RESULT_SCHEMA
    )


def _build_candidate_segments(
    sieve: RepeatPrefilter, rows: pa.Table, frequencies: FrequencyLookup
) -> pa.Table:
    """Return a shard's ranges of candidate windows that share an anchor, with their bytes."""
    data, offsets = unpack_binary(rows["text"])
    starts, ends, anchors = sieve.suspects(data, offsets, frequencies)
    ranges = windows.merge_ranges(
        starts, ends, anchors, find_row_indices(offsets, starts)
    )
    (starts, ends, anchors, row_indices), raw_bytes = (
        windows.split_long_ranges(*ranges),
        data.tobytes(),
    )
    contents = [
        raw_bytes[a : b + sieve.window - 1]
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return pa.table(
        {
            "shard": rows["shard"].take(row_indices),
            "first": starts,
            "end": ends,
            "doc_id": rows["doc_id"].take(row_indices),
            "anchor": anchors.astype(np.int64),
            "frequency": 1 << (anchors >> 58).astype(np.int64),
            "content": pa.array(contents, pa.binary()),
        }
    )


def _find_skewed_anchors(
    segments: DataFrame, window: int, max_suffixes: int
) -> DataFrame:
    """Return anchors with more than `max_suffixes` suffixes, counting distinct segments only."""
    # The factor of 3 gives an upper bound: rounding down reduces a frequency by less than half,
    # and each occurrence anchors fewer than 1.5 * `window` suffixes.
    frequent = segments.filter(F.col("frequency") * 3 * window > max_suffixes)
    num_suffixes = (F.col("end") - F.col("first")).alias("suffixes")
    distinct_segments = frequent.select(
        "anchor", F.xxhash64("content"), num_suffixes
    ).distinct()
    suffix_counts = distinct_segments.groupBy("anchor").agg(
        F.sum("suffixes").alias("load")
    )
    return suffix_counts.filter(F.col("load") > max_suffixes)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest of identical segments, since every window in the rest is a duplicate."""
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "shard", "first")
    return (
        segments.groupBy("anchor", "content")
        .agg(F.min(sort_key).alias("at"), F.sum("copies").alias("copies"))
        .select("anchor", "content", "copies", "at.doc_id", "at.shard", "at.first")
    )


def _explode_windows(segments: DataFrame, window: int) -> DataFrame:
    window_offsets = F.explode(F.sequence(F.lit(0), F.length("content") - window))
    content = F.substring("content", F.col("step") + 1, window)
    return segments.withColumn("step", window_offsets).withColumns(
        {
            "anchor": F.xxhash64(content),
            "content": content,
            "first": F.col("first") + F.col("step"),
        }
    )


def _find_retained_ranges(
    segments: pa.Table, window: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the ranges of windows to retain from the given segments."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("doc_id", "shard", "first")]
    )
    data, offsets = unpack_binary(segments["content"])
    window_counts = np.diff(offsets) - window + 1
    segment_indices = np.arange(window_counts.size).repeat(window_counts)
    sorted_suffixes = build_suffix_array(
        data, concat_ranges(offsets[:-1], window_counts), window
    )
    lengths, sources = longest_previous_factors(*sorted_suffixes, shortest=window)
    keep_mask = lengths < window
    if not keep_first:
        keep_mask[sources[~keep_mask]] = False
        keep_mask &= segments["copies"].to_numpy()[segment_indices] == 1
    positions = concat_ranges(segments["first"].to_numpy(), window_counts)[keep_mask]
    starts, ends, segment_indices = windows.merge_ranges(
        positions, positions + 1, segment_indices[keep_mask]
    )
    shard_ids = segments["shard"].to_numpy()[segment_indices]
    return pa.record_batch({"shard": shard_ids, "first": starts, "end": ends})


def _remove_duplicate_windows(
    window: int, rows: pa.Table, stretches: pa.Table
) -> pa.Table:
    """Remove candidate windows that were not retained, i.e. those covered by exactly one range."""
    data, offsets = unpack_binary(rows["text"])
    boundaries = np.sort(
        np.append(stretches["first"].to_numpy(), stretches["end"].to_numpy())
    )
    duplicate_ranges = boundaries.reshape(-1, 2)[boundaries[::2] < boundaries[1::2]]
    starts, ends, row_indices = windows.find_covered_spans(
        *duplicate_ranges.T, window, offsets
    )
    doc_starts = offsets[row_indices]
    span_offsets = np.searchsorted(starts, offsets)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": build_struct_list_array(
                span_offsets, start=starts - doc_starts, end=ends - doc_starts
            ),
            "kept": windows.remove_byte_ranges(data, offsets, starts, ends),
        }
    )
