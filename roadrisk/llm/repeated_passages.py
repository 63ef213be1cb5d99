"""Remove duplicate word sequences using prefix-partitioned suffix trees.

Each prefix is extended until its suffixes fit in one task: a rare first word is enough, while a
common one needs a longer prefix. Prefixes are hash-partitioned into groups, and each group builds
its own subtrees. An internal node at depth `min_words` is a repeat, and its leaves are the
occurrences. Leaves at consecutive positions are merged into maximal repeated passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import (
    broadcast,
    group_by_partition,
    compute_num_partitions,
    materialize_and_clean_shuffles,
)
from roadrisk.llm.kernels import suffix_trees, windows
from roadrisk.llm.kernels.arrays import (
    Batches,
    pack_binary,
    chunk_row_ranges,
    concat_ranges,
    find_row_indices,
    run_offsets,
    build_struct_list_array,
    unpack_binary,
)
from roadrisk.llm.kernels.suffix_trees import Subtrees
from roadrisk.llm.kernels.windows import RepeatPrefilter
from roadrisk.llm.kernels.words import Words, mix64
from roadrisk.llm.shards import SHARD_BYTES, FrequencyLookup, Shards

MIN_WORDS = 35
SUFFIXES_PER_GROUP = 400_000

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>,
    text binary"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove all occurrences of `min_words`-word sequences that repeat within or across documents.

    Words are split on ASCII whitespace and compared by 64-bit fingerprint, without normalization.
    Occurrences may overlap, never cross document boundaries, and are found in the original input.

    Returns `doc_id`, `n_words`, the maximal removed `spans` (start, end) as word offsets, and the
    remaining `text` with its original whitespace. Null text is treated as empty. Duplicate rows
    match each other, and null ids are passed through.
    """
    shards = Shards(docs, shard_bytes)
    prefilter = RepeatPrefilter(min_words)
    # Avoid shuffling suffixes that the prefilter proves to be unique.
    candidates = materialize_and_clean_shuffles(
        shards.map_with_census(
            lambda rows: prefilter.fingerprints(
                Words.between_blanks(rows["text"]).hashes()
            ),
            partial(_build_candidate_ranges, prefilter),
            "place bigint, suffixes bigint, words binary",
        )
    )
    total_suffixes = candidates.agg(F.sum("suffixes")).first()[0] or 0
    num_groups = compute_num_partitions(
        docs.sparkSession, total_suffixes, suffixes_per_group
    )
    heavy_prefixes = broadcast(
        docs.sparkSession,
        _find_heavy_prefixes(candidates, min_words, total_suffixes, num_groups),
    )

    def assign_groups(batches: Batches) -> Batches:
        for labels, positions in _iter_suffix_batches(batches, min_words):
            yield from _partition_suffixes(
                labels, positions, heavy_prefixes.value, num_groups
            )

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_repeat_positions(
            group, len(suffix_trees.level_depths(min_words)) - 1
        )

    partitioned = candidates.mapInArrow(
        assign_groups, "group int, labels binary, places binary, known binary"
    )
    repeats = materialize_and_clean_shuffles(
        group_by_partition(partitioned, "group", num_groups).applyInArrow(
            find_repeats, "shard int, firsts binary"
        )
    )
    deduplicated = shards.map_with_notes(
        repeats, partial(_remove_duplicate_windows, min_words), _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _build_candidate_ranges(
    sieve: RepeatPrefilter, rows: pa.Table, frequencies: FrequencyLookup
) -> pa.Table:
    """Return ranges of suffixes that may repeat.

    `place` packs the shard id into the high 32 bits and the word position into the low 32 bits.
    """
    words = Words.between_blanks(rows["text"])
    hashes = words.hashes()
    starts, ends, _ = sieve.suspects(hashes, words.offsets, frequencies)
    starts, ends, _ = windows.split_long_ranges(
        *windows.merge_ranges(starts, ends, find_row_indices(words.offsets, starts))
    )
    contents = [
        hashes[a : b + sieve.window - 1].tobytes() for a, b in zip(starts, ends)
    ]
    return pa.table(
        {
            "place": rows["shard"][0].as_py() << 32 | starts,
            "suffixes": ends - starts,
            "words": pa.array(contents, pa.binary()),
        }
    )


def _iter_suffix_batches(
    candidates: Batches, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the edge labels and positions of candidate suffixes in batches of bounded size."""
    for batch in candidates:
        for a, b in chunk_row_ranges(
            unpack_binary(batch["words"], np.uint64)[1], SUFFIXES_PER_GROUP
        ):
            words, offsets = unpack_binary(batch["words"][a:b], np.uint64)
            counts = batch["suffixes"][a:b].to_numpy()
            positions = batch["place"][a:b].to_numpy()
            labels = suffix_trees.edge_labels(
                words, concat_ranges(offsets[:-1], counts), window
            )
            yield labels, concat_ranges(positions, counts)


def _find_heavy_prefixes(
    candidates: DataFrame, window: int, total_suffixes: int, num_groups: int
) -> np.ndarray:
    """Return the sorted prefixes to extend, including all that would fill over half a group.

    A task emits a prefix only if its local frequency exceeds a quarter of one group's share, so
    the undercount is at most a quarter of a group. At most four prefixes qualify per group and
    level, so the result scales with the group count, like range partition boundaries.
    """
    min_fraction = 1 / (4 * num_groups)

    def count_prefixes(batches: Batches) -> Batches:
        for labels, positions in _iter_suffix_batches(batches, window):
            prefixes, counts = np.unique(
                suffix_trees.prefixes(labels)[:-1], return_counts=True
            )
            is_frequent = counts > min_fraction * positions.size
            yield pa.record_batch(
                {
                    "prefix": prefixes[is_frequent].view(np.int64),
                    "n": counts[is_frequent],
                }
            )

    prefix_counts = (
        candidates.mapInArrow(count_prefixes, "prefix bigint, n bigint")
        .groupBy("prefix")
        .sum("n")
    )
    heavy_prefixes = prefix_counts.filter(
        F.col("sum(n)") > min_fraction * total_suffixes
    ).toArrow()["prefix"]
    return np.sort(heavy_prefixes.to_numpy().view(np.uint64))


def _partition_suffixes(
    labels: np.ndarray,
    positions: np.ndarray,
    heavy_prefixes: np.ndarray,
    num_groups: int,
) -> Batches:
    """Deduplicate suffixes locally and assign them to groups by prefix.

    Local duplicates are already `known` to repeat, so their positions can pass through any group.
    This prevents a common passage from skewing a single group.
    """
    tree = Subtrees.build(labels)
    starts, sizes = tree.internal_nodes(len(labels))
    distinct_suffixes = np.delete(tree.leaves, concat_ranges(starts + 1, sizes - 1))
    group_ids = (
        mix64(suffix_trees.subtree_roots(labels[:, distinct_suffixes], heavy_prefixes))
        % num_groups
    ).astype(np.int32)
    order = np.argsort(group_ids, kind="stable")
    distinct_suffixes = distinct_suffixes[order]
    group_ids = group_ids[order]
    group_offsets = run_offsets(group_ids)
    yield pa.record_batch(
        {
            "group": group_ids[group_offsets[:-1]],
            "labels": pack_binary(labels.T[distinct_suffixes], group_offsets),
            "places": pack_binary(positions[distinct_suffixes], group_offsets),
            "known": pa.nulls(group_offsets.size - 1, pa.binary()),
        }
    )
    passthrough_group = (mix64(positions[:1].view(np.uint64)) % num_groups).astype(
        np.int32
    )
    known_repeats = np.sort(positions[tree.suffixes(starts, sizes)]).tobytes()
    yield pa.record_batch(
        {
            "group": passthrough_group,
            "labels": [b""],
            "places": [b""],
            "known": [known_repeats],
        }
    )


def _find_repeat_positions(group: pa.Table, num_levels: int) -> pa.Table:
    """Return, per shard, the positions of the leaves under a group's deepest internal nodes."""
    positions, known_repeats = (
        unpack_binary(group[name], np.int64)[0] for name in ("places", "known")
    )
    tree = Subtrees.build(
        unpack_binary(group["labels"], np.uint64)[0].reshape(-1, num_levels).T.copy()
    )
    repeat_positions = np.sort(
        np.append(
            positions[tree.suffixes(*tree.internal_nodes(num_levels))], known_repeats
        )
    )
    shard_offsets = run_offsets(repeat_positions >> 32)
    shard_ids = (repeat_positions[shard_offsets[:-1]] >> 32).astype(np.int32)
    return pa.table(
        {
            "shard": shard_ids,
            "firsts": pack_binary(repeat_positions.astype(np.uint32), shard_offsets),
        }
    )


def _remove_duplicate_windows(
    window: int, rows: pa.Table, repeats: pa.Table
) -> pa.Table:
    words = Words.between_blanks(rows["text"])
    window_starts = np.sort(unpack_binary(repeats["firsts"], np.uint32)[0]).astype(
        np.int64
    )
    starts, ends, row_indices = windows.find_covered_spans(
        window_starts, window_starts + 1, window, words.offsets
    )
    doc_starts = words.offsets[row_indices]
    span_offsets = np.searchsorted(starts, words.offsets)
    byte_ranges = words.starts[starts], words.ends[ends - 1]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(words.offsets),
            "spans": build_struct_list_array(
                span_offsets, start=starts - doc_starts, end=ends - doc_starts
            ),
            "text": windows.remove_byte_ranges(
                words.data, words.text_offsets, *byte_ranges
            ),
        }
    )
