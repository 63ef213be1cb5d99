"""An exact Jaccard similarity join that shares computation between related sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join",
VLDB 2017. Each set stores only the shingles that also occur in another row, rarest first; its
`size` counts all of its shingles.

The overlap of two sets is at least the overlap of their pivots, minus the pivot shingles that each
set is missing. Substituting this bound into the Jaccard threshold gives one term per set, called
its `demand`: two sets are guaranteed to match if their demands sum to at most (100 + percent)
times the overlap of their pivots.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import compress
from typing import Any

import numpy as np

from roadrisk.llm.kernels.arrays import (
    find,
    lengths_to_offsets,
    chunk_row_ranges,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

Member = dict[str, Any]

_MAX_OPEN_FAMILIES = 8
_MIN_VOTES = 5
_MAX_DELTAS_PER_FAMILY = 1 << 17
_PAIR_BATCH_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 2048


def prefix_lengths(
    stored_counts: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return each set's prefix filter length: any match shares a stored shingle in that prefix."""
    return stored_counts + (-sizes * percent) // 100 + 1


@dataclass
class Family:
    """A group of highly similar sets, each delta-encoded as `changes` against the sorted `pivot`.

    `is_tight` means all members are close enough to the pivot that any two are guaranteed to match.
    """

    pivot: np.ndarray
    members: list[Member] = field(default_factory=list)
    prefixes: list[np.ndarray] = field(default_factory=list)
    listed: list[int] = field(default_factory=list)
    change_count: int = 0
    is_tight: bool = False

    def admit(self, member: Member, shingles: np.ndarray, percent: int) -> bool:
        """Add a set if its Dice similarity to the pivot is at least 0.5; return True if added."""
        changes = np.setxor1d(self.pivot, shingles, assume_unique=True)
        if 2 * changes.size > self.pivot.size + shingles.size:
            return False
        size = member["size"]
        positions = np.arange(prefix_lengths(shingles.size, size, percent))
        # Positional filter: the later the first shared shingle, the smaller a matching set must be.
        max_match_sizes = (shingles.size - positions) * (
            100 + percent
        ) // percent - size
        self.prefixes.append(
            np.stack(
                [
                    shingles[positions],
                    np.full_like(max_match_sizes, size),
                    max_match_sizes,
                ]
            )
        )
        self.members.append(member | {"changes": changes.tobytes()})
        self.listed.append(shingles.size)
        self.change_count += changes.size
        return True

    def demands(self, percent: int) -> list[int]:
        """Return each member's demand, a weighted sum of its size and missing pivot shingles."""
        return [
            (100 + percent)
            * ((self.pivot.size + len(member["changes"]) // 8 - stored_count) // 2)
            + percent * member["size"]
            for member, stored_count in zip(self.members, self.listed)
        ]

    def centred(self, percent: int) -> list["Family"]:
        """Recompute the pivot by majority vote, splitting off tight members if at least half are.

        Voting cancels out scattered edits, so families of near-duplicates of the same text converge
        on the same pivot regardless of which task built them.
        """
        if len(self.members) < _MIN_VOTES:
            return [self]
        changes = [
            np.frombuffer(member["changes"], np.int64) for member in self.members
        ]
        shingles, votes = np.unique(np.concatenate(changes), return_counts=True)
        majority_changes = shingles[2 * votes > len(changes)]
        pivot, *changes = (
            np.setxor1d(values, majority_changes, True)
            for values in (self.pivot, *changes)
        )
        members = [
            member | {"changes": delta.tobytes()}
            for member, delta in zip(self.members, changes)
        ]
        columns = members, self.prefixes, self.listed
        recentered = Family(pivot, *columns)
        is_near_pivot = (
            2 * np.array(recentered.demands(percent)) <= (100 + percent) * pivot.size
        )
        if 2 * is_near_pivot.sum() < is_near_pivot.size:
            return [recentered]
        return [
            Family(
                pivot,
                *(list(compress(column, mask)) for column in columns),
                is_tight=is_tight,
            )
            for mask, is_tight in ((is_near_pivot, True), (~is_near_pivot, False))
            if mask.any()
        ]

    def index_entries(self) -> np.ndarray:
        """Return each distinct prefix shingle with its minimum set size and maximum match size."""
        entries = np.concatenate(self.prefixes, axis=1)
        shingles, sizes, max_match_sizes = entries[:, np.argsort(entries[0])]
        run_starts = run_offsets(shingles)[:-1]
        size_bounds = np.minimum.reduceat(sizes, run_starts), np.maximum.reduceat(
            max_match_sizes, run_starts
        )
        return np.stack([shingles[run_starts], *size_bounds])


def build_families(
    sets: Iterable[Member], percent: int, max_family_size: int
) -> Iterator[Family]:
    """Group sets sorted by `kin` into families. Grouping affects performance, not correctness."""
    for family in _cluster_by_leader(sets, percent, max_family_size):
        yield from family.centred(percent)


def _cluster_by_leader(
    sets: Iterable[Member], percent: int, max_family_size: int
) -> Iterator[Family]:
    current_key, open_families = None, []
    for member in sets:
        if member["kin"] != current_key:
            yield from open_families
            current_key, open_families = member["kin"], []
        shingles = np.frombuffer(member.pop("shingles"), np.int64)
        matches = (
            index
            for index, candidate in enumerate(open_families)
            if candidate.admit(member, shingles, percent)
        )
        if (index := next(matches, None)) is None:
            family = Family(np.sort(shingles))
            family.admit(member, shingles, percent)
        else:
            family = open_families.pop(index)
        if (
            len(family.members) >= max_family_size
            or family.change_count >= _MAX_DELTAS_PER_FAMILY
        ):
            yield family
        else:
            open_families.insert(0, family)
        if len(open_families) > _MAX_OPEN_FAMILIES:
            yield open_families.pop()
    yield from open_families


def find_candidate_entry_pairs(
    shingles: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield pairs of entries in the same posting list that are within each other's max match size.

    Entries must be sorted by shingle, then into blocks by size, then by prefix position (that is,
    by descending max match size). Each entry probes the blocks up to its own size, binary searches
    for the first entry that fails the positional filter, and skips the rest of that block.
    """
    list_offsets = run_offsets(shingles)
    block_offsets = run_offsets(shingles, sizes)
    list_keys = offsets_to_row_indices(list_offsets) << 32
    block_ids = offsets_to_row_indices(block_offsets)
    sort_keys = (block_ids << 32) - max_match_sizes
    running_max = np.append(
        np.maximum.accumulate(list_keys + max_match_sizes)[block_offsets[:-1]], -1
    )
    probes = np.arange(shingles.size)
    probe_blocks = block_ids
    while (
        is_active := running_max[probe_blocks] >= list_keys[probes] + sizes[probes]
    ).any():
        probes = probes[is_active]
        probe_blocks = probe_blocks[is_active]
        starts = block_offsets[probe_blocks]
        cutoffs = np.searchsorted(
            sort_keys, (probe_blocks << 32) - sizes[probes], side="right"
        )
        counts = np.where(
            sizes[starts] <= max_match_sizes[probes],
            np.minimum(cutoffs, probes) - starts,
            0,
        )
        for lo, hi in chunk_row_ranges(lengths_to_offsets(counts), _PAIR_BATCH_SIZE):
            yield np.stack(
                [
                    probes[lo:hi].repeat(counts[lo:hi]),
                    concat_ranges(starts[lo:hi], counts[lo:hi]),
                ]
            )
        probe_blocks = probe_blocks - 1


class PivotDeltas:
    """A family's pivot and the shingles that each member adds to or removes from it."""

    def __init__(self, pivot: bytes, changes: list[bytes]) -> None:
        self.pivot = np.frombuffer(pivot, np.int64)
        self.count = len(changes)
        self.shingles = np.frombuffer(b"".join(changes), np.int64)
        self._members = np.arange(self.count).repeat(
            [len(delta) // 8 for delta in changes]
        )
        self._signs = np.where(find(self.pivot, self.shingles) >= 0, -1, 1)

    def gains_against(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `shingles`, minus the pivot's overlap."""
        is_shared = find(shingles, self.shingles) >= 0
        return np.bincount(self._members, self._signs * is_shared, self.count).astype(
            np.int64
        )

    def signs_at(self, shingles: np.ndarray) -> np.ndarray:
        """Return a (member, sorted shingle) matrix: 1 if added, -1 if removed, otherwise 0."""
        signs = np.zeros((self.count, shingles.size + 1), np.float32)
        signs[self._members, find(shingles, self.shingles)] = self._signs
        return signs[:, :-1]


def overlaps(left: PivotDeltas, right: PivotDeltas) -> np.ndarray:
    """Return the intersection size for every pair of left and right members.

    Only the left pivot's overlaps are computed directly. Each member's overlaps are derived from
    them by adjusting for the shingles in which it differs from the pivot.
    """
    pivot_overlaps = (find(right.pivot, left.pivot) >= 0).sum() + right.gains_against(
        left.pivot
    )
    overlap_counts = pivot_overlaps + left.gains_against(right.pivot)[:, None]
    shared_changes = np.intersect1d(left.shingles, right.shingles)
    for offset in range(0, shared_changes.size, _SHINGLE_BATCH_SIZE):
        batch = shared_changes[offset : offset + _SHINGLE_BATCH_SIZE]
        overlap_counts += (left.signs_at(batch) @ right.signs_at(batch).T).astype(
            np.int64
        )
    return overlap_counts


def label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and non-isolated column with the lowest row in its connected component."""
    num_rows = len(adjacency)
    row_labels = np.arange(num_rows, dtype=np.min_scalar_type(num_rows))
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], num_rows).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, num_rows).min(axis=1)
        )
        if np.array_equal(new_labels, row_labels):
            return row_labels.astype(np.int64), column_labels.astype(np.int64)
        row_labels = new_labels[new_labels]
