"""Depth-limited suffix arrays and longest previous factor (LPF) computation."""

import numpy as np

_SUFFIX_BATCH_SIZE = 2048


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Returns the suffix array as indices into `starts`, and the longest common prefix (LCP) array,
    which holds the number of leading bytes each suffix shares with its predecessor.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    lcp = np.zeros(suffix_array.size, np.int64)
    mismatch_buffer = np.ones((_SUFFIX_BATCH_SIZE, depth + 1), bool)
    for offset in range(1, suffix_array.size, _SUFFIX_BATCH_SIZE):
        rows = prefixes[suffix_array[offset - 1 : offset + _SUFFIX_BATCH_SIZE]]
        mismatches = mismatch_buffer[: len(rows) - 1]
        np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :depth])
        lcp[offset : offset + len(mismatches)] = mismatches.argmax(axis=1)
    return suffix_array, lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, shortest: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source of each suffix's longest earlier match, in text order.

    The source is the previous or next smaller value in the suffix array, whichever has the longer
    common prefix. Matches shorter than `shortest` get length 0 and source -1.
    """
    prev_smaller = _previous_smaller(suffix_array, lcp, shortest)
    next_smaller = _previous_smaller(
        suffix_array[::-1], np.roll(lcp, -1)[::-1], shortest
    )[:, ::-1]
    factors = np.empty_like(prev_smaller)
    factors[:, suffix_array] = np.where(
        prev_smaller[0] >= next_smaller[0], prev_smaller, next_smaller
    )
    return factors[0], factors[1]


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return the match length and position of each entry's previous smaller value.

    Uses vectorized pointer jumping to skip larger entries, tracking the minimum LCP along the way.
    """
    pointers = np.arange(positions.size) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= shortest)
    while (active := active[positions[pointers[active]] > positions[active]]).size:
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= shortest]
    return np.where(
        match_lengths >= shortest, [match_lengths, positions[pointers]], [[0], [-1]]
    )
