"""Fixed-length symbol windows: finding duplicate candidates and the spans that duplicates cover.

A window is identified by its start position in a shard's concatenated texts. A window range is a
contiguous range of such positions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadrisk.llm.kernels.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_row_indices,
    run_offsets,
)
from roadrisk.llm.kernels.words import ngram_hashes, mix64

_SYMBOL_BATCH_SIZE = 1 << 16
_MAX_RANGE_LENGTH = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepeatPrefilter:
    """A prefilter that discards provably unique windows and never discards a duplicate.

    The minimizer of a position is the smallest hash among the next few short n-grams. Equal windows
    contain equal minimizers, so a window with a minimizer that occurs once in the corpus is unique.
    """

    window: int

    @property
    def _gram(self) -> int:
        return max(1, self.window // 6)

    @property
    def _choice(self) -> int:
        return max(1, self.window // 4)

    def fingerprints(self, symbols: np.ndarray) -> np.ndarray:
        """Return the minimizers to count, repeating any whose run is too long for a single n-gram."""
        offsets, minimizers = self._anchors(symbols)
        return minimizers.repeat(-(-np.diff(offsets) // self._choice))

    def suspects(
        self,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        lookup_frequencies: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return short ranges of candidate windows and the rarest minimizer in each range's windows.

        That minimizer depends only on a window's content. Its top six bits hold log2 of its count.
        """
        offsets, minimizers = self._anchors(symbols)
        log_counts = np.frexp(lookup_frequencies(minimizers))[1].astype(np.uint64) - 1
        last_offset = self.window - self._gram - self._choice + 1
        boundaries = [
            offsets,
            offsets - last_offset,
            text_offsets,
            text_offsets - self.window + 1,
        ]
        boundaries = np.sort(np.maximum(np.concatenate(boundaries), 0), kind="stable")
        starts, ends = boundaries[:-1], boundaries[1:]
        starts, ends = starts[starts < ends], ends[starts < ends]
        fits_in_text = (
            starts + self.window
            <= text_offsets[find_row_indices(text_offsets, starts) + 1]
        )
        starts = starts[fits_in_text]
        ends = ends[fits_in_text]
        run_bounds = np.stack(
            [
                find_row_indices(offsets, starts),
                find_row_indices(offsets, starts + last_offset) + 1,
            ],
            axis=1,
        )
        unique_before = lengths_to_offsets(log_counts == 0)[run_bounds]
        is_candidate = unique_before[:, 0] == unique_before[:, 1]
        ranks = np.append(log_counts << 58 | minimizers >> 6, np.uint64(0))
        rarest = np.minimum.reduceat(ranks, run_bounds[is_candidate].ravel())[::2]
        return starts[is_candidate], ends[is_candidate], rarest

    def _anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the run-length encoded minimizers as run offsets and one minimizer per run."""
        lookahead = self._gram + self._choice - 2
        n_positions = max(symbols.size - lookahead, 0)
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_positions, _SYMBOL_BATCH_SIZE):
            batch = (
                symbols[batch_start : batch_start + _SYMBOL_BATCH_SIZE + lookahead]
                * _HASH_MULTIPLIER
            )
            min_hashes = _sliding_minimum(ngram_hashes(batch, self._gram), self._choice)
            runs = run_offsets(min_hashes)[:-1]
            starts.append(batch_start + runs)
            minimizers.append(min_hashes[runs])
        starts = np.concatenate([*starts, [n_positions]])
        minimizers = np.concatenate(minimizers)
        runs = run_offsets(minimizers)
        return starts[runs], mix64(minimizers[runs[:-1]])


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges with equal labels. Ranges must be sorted and not nested."""
    group_ids = np.cumsum(starts > np.roll(ends, 1))
    runs = run_offsets(group_ids, *labels)
    return (
        starts[runs[:-1]],
        ends[runs[1:] - 1],
        *(label[runs[:-1]] for label in labels),
    )


def split_long_ranges(
    starts: np.ndarray, ends: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split long ranges so that a very long text produces many rows instead of one oversized row."""
    n_chunks = -((starts - ends) // _MAX_RANGE_LENGTH)
    starts = starts.repeat(n_chunks) + concat_ranges(0, n_chunks) * _MAX_RANGE_LENGTH
    ends = np.minimum(ends.repeat(n_chunks), starts + _MAX_RANGE_LENGTH)
    return starts, ends, *(label.repeat(n_chunks) for label in labels)


def find_covered_spans(
    starts: np.ndarray, ends: np.ndarray, window: int, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and text indices of the maximal spans covered by sorted window ranges."""
    return merge_ranges(
        starts, ends + window - 1, find_row_indices(text_offsets, starts)
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts. Ranges must be sorted, disjoint and each within one text."""
    lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=data.size
    )
    keep_mask = (np.arange(lengths.size) % 2 == 0).repeat(lengths)
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return pack_binary(data[keep_mask], offsets - removed_before)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
