"""An index of MinHash signatures, partitioned by set size, for containment search.

Signatures use one-permutation hashing: the hash range is split into equal bins, and each set keeps
its minimum hash per bin. Two sets collide in a bin with probability equal to their Jaccard
similarity. A short item inside a long document has very low similarity, so the number of bins is
chosen per pair of size partitions, based on that pair's minimum overlap and maximum union size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadrisk.llm.kernels.arrays import (
    find,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    offsets_to_row_indices,
    run_offsets,
    build_struct_list_array,
)
from roadrisk.llm.kernels.words import Words, shingle_sets

# Partition p covers set sizes in [2**(p - 1), 2**p).
_NUM_PARTITIONS = 32
_UINT64_MAX = np.iinfo(np.uint64).max


def max_bin_width(min_overlap: int, max_union: int, miss_rate: float) -> int:
    """Return the largest bin width that keeps the false negative rate within `miss_rate`."""
    for bits in range(1, 64):
        load = max_union / 2**bits
        prob_not_min = 1 + math.expm1(-load) / load
        if prob_not_min**min_overlap <= miss_rate:
            return 2 ** (64 - bits)
    return 1


@dataclass(frozen=True)
class _SizePartition:
    """Sorted shingles of similarly sized items, with a bin width per document size partition."""

    shingles: np.ndarray
    leads: np.ndarray
    items: np.ndarray
    bin_widths: np.ndarray


class ContainmentIndex:
    """Index for finding items with at least `percent` percent of their shingles in a text."""

    def __init__(
        self, items: pa.Table, shingle_size: int, percent: int, miss_rate: float
    ) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._width = shingle_size
        self._percent = percent
        self._shingles, self._offsets = shingle_sets(
            Words.folded(items["text"]), shingle_size
        )
        self._sizes = np.diff(self._offsets)
        self._partitions = []
        item_rows = offsets_to_row_indices(self._offsets)
        max_widths = _signature_widths(self._shingles, self._offsets)
        partitions = _size_partition_index(self._sizes)[item_rows]
        for partition in np.unique(partitions).tolist():
            indices = np.flatnonzero(partitions == partition)
            indices = indices[np.argsort(self._shingles[indices])]
            min_overlap = math.ceil(2 ** (partition - 1) * percent / 100)
            bin_widths = [
                max_bin_width(min_overlap, 2**partition + 2**p, miss_rate)
                for p in range(_NUM_PARTITIONS)
            ]
            self._partitions.append(
                _SizePartition(
                    self._shingles[indices],
                    max_widths[indices],
                    item_rows[indices],
                    np.uint64(bin_widths),
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text as (item_id, shared_shingles, item_shingles)."""
        shingles, offsets = shingle_sets(Words.folded(texts), self._width)
        max_widths = _signature_widths(shingles, offsets)
        sizes = np.diff(offsets)
        matches = [np.empty((3, 0), np.int64)]
        for partition in self._partitions:
            bin_widths = partition.bin_widths[_size_partition_index(sizes)]
            minhash_indices = np.flatnonzero(max_widths >= np.repeat(bin_widths, sizes))
            minhash_indices = minhash_indices[
                find(partition.shingles, shingles[minhash_indices]) >= 0
            ]
            text_rows = find_row_indices(offsets, minhash_indices)
            boundaries = run_offsets(text_rows)
            for row, indices in zip(
                text_rows[boundaries[:-1]], np.split(minhash_indices, boundaries[1:-1])
            ):
                items = _find_candidate_items(
                    partition, shingles[indices], bin_widths[row]
                )
                shared_counts = self._count_shared(
                    items, shingles[offsets[row] : offsets[row + 1]]
                )
                meets_threshold = (
                    100 * shared_counts >= self._percent * self._sizes[items]
                )
                matches.append(
                    np.stack([np.full_like(items, row), items, shared_counts])[
                        :, meets_threshold
                    ]
                )
        matches = np.concatenate(matches, axis=1)
        text_rows, items, shared_counts = matches[:, np.lexsort(matches[::-1])]
        return build_struct_list_array(
            np.searchsorted(text_rows, np.arange(offsets.size)),
            item_id=self._ids.take(items),
            shared_shingles=shared_counts,
            item_shingles=self._sizes[items],
        )

    def _count_shared(self, items: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        is_shared = (
            find(shingles, self._shingles[concat_ranges(self._offsets[items], sizes)])
            >= 0
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


def _find_candidate_items(
    partition: _SizePartition, minhashes: np.ndarray, bin_width: np.uint64
) -> np.ndarray:
    """Return the items whose signature at `bin_width` contains any of `minhashes`."""
    starts = np.searchsorted(partition.shingles, minhashes)
    entries = concat_ranges(
        starts, np.searchsorted(partition.shingles, minhashes, side="right") - starts
    )
    return np.unique(partition.items[entries[partition.leads[entries] >= bin_width]])


def _signature_widths(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an upper bound on the bin widths at which each shingle is the minimum of its bin.

    This encodes the signatures for all bin widths at once. Each set must be sorted.
    """
    max_widths = shingles ^ np.roll(shingles, 1)
    max_widths[offsets[offsets < shingles.size]] = _UINT64_MAX
    return max_widths


def _size_partition_index(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1]
