"""Depth-limited, word-level suffix trees, built in partitions that share a prefix.

Branching becomes rarer with depth, so each level spans three times as many words as the previous
one. Each edge is labeled with the hash of its words, and a suffix is a sequence of edge labels.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from roadrisk.llm.kernels.arrays import find, concat_ranges
from roadrisk.llm.kernels.words import ngram_hashes, mix64


def level_depths(window: int) -> list[int]:
    """Return the depth of each level in words, from the root down to `window`."""
    depths = [0, 1]
    while 9 * depths[-1] <= window:
        depths.append(3 * depths[-1])
    return sorted({*depths, window})


def edge_labels(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the edge labels of the suffixes at `starts`, with shape (level, suffix)."""
    edges = pairwise(level_depths(window))
    return np.stack(
        [
            ngram_hashes(words, end_depth - start_depth)[starts + start_depth]
            for start_depth, end_depth in edges
        ]
    )


def prefixes(labels: np.ndarray) -> np.ndarray:
    """Return a hash of the full path from the root for each (level, suffix)."""
    path_hashes = labels.copy()
    for level in range(1, len(path_hashes)):
        path_hashes[level] += mix64(path_hashes[level - 1])
    return path_hashes


def subtree_roots(labels: np.ndarray, heavy_prefixes: np.ndarray) -> np.ndarray:
    """Return each suffix's shortest prefix not in the sorted `heavy_prefixes`, or its full path."""
    roots, *deeper_levels = prefixes(labels)
    active = np.arange(roots.size)
    for level_prefixes in deeper_levels:
        active = active[find(heavy_prefixes, roots[active]) >= 0]
        roots[active] = level_prefixes[active]
    return roots


@dataclass(frozen=True)
class Subtrees:
    """Sorted `leaves`, with the level at which each branches from its predecessor in `forks`.

    An internal node is a maximal range of leaves that branch at that node's level or deeper.
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def build(cls, labels: np.ndarray) -> "Subtrees":
        """Build the subtrees by sorting suffixes lexicographically by edge label."""
        leaves = np.lexsort(labels[::-1])
        branch_levels = np.zeros(leaves.size + 1, np.int8)
        shares_prefix = True
        for level_labels in labels:
            sorted_labels = level_labels[leaves]
            shares_prefix &= sorted_labels[1:] == sorted_labels[:-1]
            branch_levels[1:-1] += shares_prefix
        return cls(leaves, branch_levels)

    def internal_nodes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf and leaf count of each topmost internal node at or below `level`."""
        boundaries = np.flatnonzero(self.forks < level)
        sizes = np.diff(boundaries)
        return boundaries[:-1][sizes > 1], sizes[sizes > 1]

    def suffixes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given leaf ranges."""
        return self.leaves[concat_ranges(starts, sizes)]
