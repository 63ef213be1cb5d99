"""Vectorized edge relaxation for many concurrent searches within one region.

A slot is the flat index of a (search, node) pair: `search * node count + node`.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Searches are processed in chunks of this many slots (about 32 MB), or fewer for dense graphs.
_SLOTS_PER_CHUNK = 2_000_000

# Maps (source slots, arcs, destination slots) to candidate costs and tie-breakers.
ExtendFn = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def values(table: pa.Table, name: str) -> np.ndarray:
    """Return a column as a NumPy array."""
    return table[name].to_numpy()


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(sorted_values != np.concatenate([[-1], sorted_values])[:-1])


class AdjacencyIndex:
    """CSR-style index of a region's arcs by source node (`near`)."""

    def __init__(self, near: np.ndarray, far: np.ndarray, size: int) -> None:
        self.size = size
        self._order = np.argsort(near, kind="stable")
        self._degree = np.bincount(near, minlength=size)
        self._end = np.cumsum(self._degree)
        self._stride = far - near

    def expand(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position in `slots`, arc index and destination slot of each outgoing arc."""
        nodes = slots % self.size
        degree = self._degree[nodes]
        parent = np.repeat(np.arange(slots.size), degree)
        arc = self._order[
            (self._end[nodes] - np.cumsum(degree))[parent] + np.arange(parent.size)
        ]
        return parent, arc, slots[parent] + self._stride[arc]


class RegionGraph:
    """In-memory graph of one region. Nodes are indexed in grid cell order for cache locality."""

    def __init__(self, arcs: pa.Table) -> None:
        endpoints = np.concatenate([values(arcs, "node_id"), values(arcs, "other_id")])
        self._sorted_ids, endpoints = np.unique(endpoints, return_inverse=True)
        self.size = self._sorted_ids.size
        cells = np.zeros(self.size, np.int64)
        cells[endpoints[: arcs.num_rows]] = values(arcs, "cell")
        cell_order = np.argsort(cells, kind="stable")
        self.ids = self._sorted_ids[cell_order]
        self._numbers = np.argsort(cell_order)
        src, dst = np.split(self._numbers[endpoints], 2)
        order = np.argsort(src)
        self.arcs = arcs.take(order)
        self._near = src[order]
        self._far = dst[order]

    def number(self, ids: np.ndarray) -> np.ndarray:
        """Map node ids to local node indices."""
        return self._numbers[np.searchsorted(self._sorted_ids, ids)]

    @cached_property
    def onward(self) -> AdjacencyIndex:
        return AdjacencyIndex(self._near, self._far, self.size)

    @cached_property
    def back(self) -> AdjacencyIndex:
        return AdjacencyIndex(self._far, self._near, self.size)

    def reached_by(self, flag_column: str) -> np.ndarray:
        """Return a mask of the nodes that have an incoming arc with `flag_column` set."""
        return (
            np.bincount(self._far[values(self.arcs, flag_column)], minlength=self.size)
            > 0
        )

    def chunks(self, rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table]]:
        """Yield (rows, their slots, one seed row per search) for each chunk of searches."""
        rows = rows.filter(np.isin(values(rows, "node_id"), self.ids))
        seeds = rows.filter(rows["starts"])
        search_ids, first_seed = np.unique(values(seeds, "search"), return_index=True)
        rows = rows.filter(np.isin(values(rows, "search"), search_ids)).sort_by(
            "search"
        )
        search_idx = np.searchsorted(search_ids, values(rows, "search"))
        slots = search_idx * self.size + self.number(values(rows, "node_id"))
        chunk_size = max(
            1, _SLOTS_PER_CHUNK // max(1, self.size, self.arcs.num_rows // 4)
        )
        for offset in range(0, search_ids.size, chunk_size):
            start, stop = np.searchsorted(search_idx, [offset, offset + chunk_size])
            searches = seeds.take(first_seed[offset : offset + chunk_size])
            yield rows[start:stop], slots[start:stop] - offset * self.size, searches


class Labels:
    """The best label found for each slot, compared by `cost` and then by the tie-breaker `tie`."""

    def __init__(self, num_slots: int) -> None:
        self.cost = np.full(num_slots, np.inf)
        self.tie = np.zeros(num_slots, np.int64)
        self._used = [np.empty(0, np.int64)]

    def used(self) -> np.ndarray:
        """Return the labeled slots, possibly with duplicates."""
        self._used = [np.concatenate(self._used)]
        return self._used[0]

    def clear(self) -> None:
        """Reset all labels, in time proportional to the labeled slots rather than to all slots."""
        used = self.used()
        self.cost[used], self.tie[used], self._used = np.inf, 0, [np.empty(0, np.int64)]

    def equal(self, slots: np.ndarray, cost: np.ndarray, tie: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that equal their slot's current label."""
        return (cost == self.cost[slots]) & (tie == self.tie[slots])

    def beaten(
        self, slots: np.ndarray, cost: np.ndarray, tie: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that improve on their slot's current label."""
        current_cost = self.cost[slots]
        return (cost < current_cost) | (
            (cost == current_cost) & (tie < self.tie[slots])
        )

    def offer(self, slots: np.ndarray, cost: np.ndarray, tie: np.ndarray) -> np.ndarray:
        """Apply each slot's best candidate if it improves the label. Return the updated slots."""
        improved = np.flatnonzero(self.beaten(slots, cost, tie))
        slots = slots[improved]
        cost = cost[improved]
        tie = tie[improved]
        self._used.append(slots[self.cost[slots] == np.inf])
        np.minimum.at(self.cost, slots, cost)
        cheapest = np.flatnonzero(cost == self.cost[slots])
        slots, tie = slots[cheapest], tie[cheapest]
        self.tie[slots] = tie
        np.minimum.at(self.tie, slots, tie)
        return slots

    def relax(
        self,
        frontier: np.ndarray,
        adjacency: AdjacencyIndex,
        extend: ExtendFn,
        get_bounds: Callable[[], np.ndarray],
        delta: float,
    ) -> None:
        """Relax arcs until no label improves. Labels above their search's bound are not expanded.

        As in delta-stepping, a label is deferred while it exceeds its search's cheapest frontier
        label by more than `delta`, so few nodes are expanded twice.
        """
        while frontier.size:
            frontier = np.sort(frontier, kind="stable")
            frontier = frontier[run_starts(frontier)]
            cost = self.cost[frontier]
            search_idx = frontier // adjacency.size
            bound = get_bounds()
            min_cost = np.full(bound.size, np.inf)
            np.minimum.at(min_cost, search_idx, cost)
            ready = cost <= np.minimum(min_cost + delta, bound)[search_idx]
            src = frontier[ready]
            deferred = frontier[~ready & (cost <= bound[search_idx])]
            parent, arc, dst = adjacency.expand(src)
            frontier = np.concatenate(
                [deferred, self.offer(dst, *extend(src[parent], arc, dst))]
            )
