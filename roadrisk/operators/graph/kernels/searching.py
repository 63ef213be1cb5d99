"""A single pass of batched shortest-path searches within one region."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadrisk.operators.graph.kernels.relaxing import (
    Labels,
    RegionGraph,
    run_starts,
    values,
)

RESULT_SCHEMA = pa.schema(
    {
        "objective": pa.string(),
        "search": pa.int64(),
        "ceiling": pa.float64(),
        "bound": pa.float64(),
        "node_id": pa.int64(),
        "cost": pa.float64(),
        "tie": pa.int64(),
        "leg": pa.list_(pa.struct({"node_id": pa.int64(), "cost": pa.float64()})),
        "exits": pa.bool_(),
        "wanted": pa.bool_(),
    }
)

_NOWHERE, _UNSEEN = -1, -2


@dataclass(frozen=True)
class SearchOptions:
    """Configuration for shortest-path searches.

    Attributes:
        bottleneck: use the maximum edge cost as the path cost instead of the sum.
        stretch: stop once no target's cost could improve by more than this factor.
        trace: include each label's `leg`: the nodes and costs back to a seed of this pass.
        tally: for a search that ends in this region, return only the number of watched nodes it
            reached, excluding seeds. The count is stored in `tie`, in a row with a null `node_id`.
        indirect: exclude edges that lead directly from a node with a toll to a target.
    """

    bottleneck: bool = False
    stretch: float = 1.0
    trace: bool = False
    tally: bool = False
    indirect: bool = False

    def run(self, rows: pa.Table, arcs: pa.Table) -> pa.Table:
        """Search from the seeds and return the labels of targets, watched nodes and exit nodes.

        Targets that are in the region but not reached have infinite cost.
        """
        graph = RegionGraph(arcs)
        if not (chunks := list(graph.chunks(rows))):
            return RESULT_SCHEMA.empty_table()
        workspace = _Workspace(graph, max(searches.num_rows for *_, searches in chunks))
        results = [_SearchBatch(self, workspace, *chunk).search() for chunk in chunks]
        return pa.concat_tables([RESULT_SCHEMA.empty_table(), *results])


class _Workspace:
    """Buffers reused by all chunks of a region. Each chunk resets only the slots it used.

    Search time therefore scales with the number of nodes reached, not with the region's size.
    """

    def __init__(self, piece: RegionGraph, max_searches: int) -> None:
        self.piece = piece
        num_slots = max_searches * piece.size
        self.arcs = {
            name: values(piece.arcs, name) for name in ("cost", "tie", "level")
        }
        self.step = self.arcs["cost"].mean()
        self.exits = piece.reached_by("exits")
        self.is_closed = not self.exits.any()
        self.listed = self.exits | piece.reached_by("watched")
        self.labels = Labels(num_slots)
        self.previous = np.full(num_slots, _UNSEEN)
        self.is_target = np.zeros(num_slots, bool)
        self.tolls = np.zeros(num_slots)


class _SearchBatch:
    """A batch of searches that run in lockstep within one region."""

    def __init__(
        self,
        method: SearchOptions,
        workspace: _Workspace,
        rows: pa.Table,
        slots: np.ndarray,
        searches: pa.Table,
    ) -> None:
        self.method = method
        self.space = workspace
        self.slots = slots
        self.heads = searches
        self.piece = workspace.piece
        self.arcs = workspace.arcs
        self.labels = workspace.labels
        self.seeds = rows.filter(rows["starts"])
        self.seed_slots = slots[values(rows, "starts")]
        self.targets = slots[values(rows, "wanted")]
        self.is_target = workspace.is_target
        self.is_target[self.targets] = True
        self.budget = values(searches, "bound")
        self.ceiling = values(searches, "ceiling")
        self.has_ceiling = np.isfinite(self.ceiling).any()
        tolls = values(rows, "toll")
        np.add.at(workspace.tolls, slots, tolls)
        self.tolls = workspace.tolls if tolls.any() else None
        self.seekers = self.targets // self.piece.size
        num_targets = values(searches, "target_count")
        num_local_targets = np.bincount(self.seekers, minlength=searches.num_rows)
        all_targets_local = (num_local_targets > 0) & (num_local_targets == num_targets)
        # A closed region has no exits, so targets outside it do not prevent early termination.
        self.nearest_stop = np.where(
            all_targets_local | (workspace.is_closed & (num_targets > 0)), 0, np.inf
        )
        self.stretch = np.where(all_targets_local, method.stretch, 1.0)

    def search(self) -> pa.Table:
        labels = self.labels
        workspace = self.space
        seeds = self.seeds
        frontier = labels.offer(
            self.seed_slots, values(seeds, "cost"), values(seeds, "tie")
        )
        labels.relax(
            frontier, self.piece.onward, self._extend, self._bounds, workspace.step
        )
        result = self._report()
        labels.clear()
        workspace.is_target[self.slots], workspace.tolls[self.slots] = False, 0.0
        return result

    def _report(self) -> pa.Table:
        labels = self.labels
        graph = self.piece
        bound = self._bounds()
        is_exit = self.space.exits
        visited = labels.used()
        visited = np.sort(visited[self.space.listed[visited % graph.size]])
        visited = visited[run_starts(visited)]
        visited = visited[labels.cost[visited] <= bound[visited // graph.size]]
        reported = np.concatenate([self.targets, visited[~self.is_target[visited]]])
        reported = reported[
            np.isfinite(labels.cost[reported]) | self.is_target[reported]
        ]
        search_idx, node_idx = np.divmod(reported, graph.size)
        exits_region = is_exit[node_idx] & (
            labels.cost[reported] <= np.nan_to_num(bound)[search_idx]
        )
        legs = self._legs(reported) if self.method.trace else pa.nulls(reported.size)

        searches = self.heads.select(["objective", "search", "ceiling"])
        columns = [
            *searches.take(search_idx).columns,
            bound[search_idx],
            graph.ids[node_idx],
        ]
        columns += [labels.cost[reported], labels.tie[reported], legs, exits_region]
        table = pa.table([*columns, self.is_target[reported]], schema=RESULT_SCHEMA)
        if not self.method.tally:
            return table
        is_active = np.isin(search_idx, search_idx[exits_region])
        finished = search_idx[~is_active & ~np.isin(reported, self.seed_slots)]
        finished, counts = np.unique(finished, return_counts=True)
        count_rows = searches.take(finished).append_column(
            "cost", [np.zeros(finished.size)]
        )
        count_rows = count_rows.append_column("tie", [counts])
        return pa.concat_tables(
            [table.filter(is_active), count_rows], promote_options="default"
        )

    def _bounds(self) -> np.ndarray:
        max_target_cost = self.nearest_stop.copy()
        np.maximum.at(max_target_cost, self.seekers, self.labels.cost[self.targets])
        return np.minimum(self.budget, max_target_cost / self.stretch)

    def _extend(
        self, src: np.ndarray, arc: np.ndarray, dst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        combine = np.maximum if self.method.bottleneck else np.add
        cost = combine(self.labels.cost[src], self.arcs["cost"][arc])
        if self.tolls is not None:
            cost += self.tolls[dst]
            if self.method.indirect:
                cost[(self.tolls[src] > 0) & self.is_target[dst]] = np.inf
        if self.has_ceiling:
            cost[self.arcs["level"][arc] > self.ceiling[src // self.piece.size]] = (
                np.inf
            )
        return cost, self.labels.tie[src] + self.arcs["tie"][arc]

    def _legs(self, end_slots: np.ndarray) -> pa.Array:
        """Backtrack from each end slot to a seed via the optimal predecessor with the lowest id."""
        graph = self.piece
        predecessors = self.space.previous
        frontier = end_slots
        predecessors[end_slots[np.isinf(self.labels.cost[end_slots])]] = _NOWHERE
        while (frontier := np.unique(frontier[predecessors[frontier] == _UNSEEN])).size:
            parent, arc, src = graph.back.expand(frontier)
            is_tight = self.labels.equal(
                frontier[parent], *self._extend(src, arc, frontier[parent])
            )
            parent, src = parent[is_tight], src[is_tight]
            group_starts = run_starts(parent)
            min_id_nodes = graph.number(
                np.minimum.reduceat(graph.ids[src % graph.size], group_starts)
            )
            selected = src[group_starts] // graph.size * graph.size + min_id_nodes
            predecessors[frontier] = _NOWHERE
            predecessors[frontier[parent[group_starts]]] = selected
            frontier = selected

        steps = [(np.arange(end_slots.size), end_slots)]
        lengths = np.zeros(end_slots.size + 1, np.int32)
        for path_idx, slots in steps:
            lengths[path_idx + 1] += 1
            if (has_predecessor := predecessors[slots] != _NOWHERE).any():
                steps.append(
                    (path_idx[has_predecessor], predecessors[slots[has_predecessor]])
                )
        offsets = np.cumsum(lengths, dtype=np.int32)
        path_slots = np.empty(lengths.sum(), np.int64)
        for step, (path_idx, slots) in enumerate(steps):
            path_slots[offsets[path_idx] + step] = slots
        predecessors[path_slots] = _UNSEEN
        path_nodes = graph.ids[path_slots % graph.size], self.labels.cost[path_slots]
        path_nodes = pa.StructArray.from_arrays(path_nodes, ["node_id", "cost"])
        return pa.ListArray.from_arrays(offsets, path_nodes)
