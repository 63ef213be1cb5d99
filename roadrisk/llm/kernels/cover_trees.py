"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search."""

import io
from dataclasses import dataclass

import numpy as np

from roadrisk.llm.kernels.arrays import run_offsets

# A child's covering radius is at most its parent's radius divided by this factor.
_SCALE_BASE = 1.3
_LEAF_SIZE = 64
# Smaller children are merged into one leaf, since bounding them separately is not worth the cost.
_MIN_CHILD_SIZE = 16
# Bounds are padded by this fraction of the squared norms, well above any rounding error.
_TOLERANCE = 1e-9

_NO_SCORE = -np.iinfo(np.int64).max


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree with points stored in tree order. Node 0 is the root.

    Node n contains `points[firsts[n]:ends[n]]`. These points lie within `radii[n]` of the point
    at index `centers[n]`, and their maximum norm is `norms[n]`.
    """

    ids: np.ndarray
    points: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build the tree top-down, covering each node with a net of smaller balls."""
        vectors = points.astype(np.float64)
        order = np.arange(ids.size)
        point_norms = np.linalg.norm(vectors, axis=1)
        nodes = [(0, ids.size, 0, True)]
        radii = []
        norms = []
        child_offsets = [1]
        for start, end, center, can_split in nodes:
            members = order[start:end]
            distances = np.linalg.norm(vectors[members] - vectors[center], axis=1)
            radii.append(distances.max())
            norms.append(point_norms[members].max())
            if can_split and members.size > _LEAF_SIZE and radii[-1] > 0:
                assignments = _assign_to_net(vectors, members, center, distances)
                sort_order = np.argsort(assignments, kind="stable")
                order[start:end], assignments = (
                    members[sort_order],
                    assignments[sort_order],
                )
                boundaries = run_offsets(assignments)
                for lo, hi, child_center in zip(
                    boundaries, boundaries[1:], assignments[boundaries[:-1]]
                ):
                    nodes.append(
                        (
                            start + lo,
                            start + hi,
                            center if child_center < 0 else child_center,
                            child_center >= 0,
                        )
                    )
            child_offsets.append(len(nodes))
        starts, ends, centers, _ = np.array(nodes).T
        node_arrays = map(np.array, (radii, norms, child_offsets))
        return cls(
            ids[order],
            points[order],
            starts,
            ends,
            np.argsort(order)[centers],
            *node_arrays,
        )

    @classmethod
    def from_bytes(cls, serialized: bytes, dim: int) -> "CoverTree":
        """Deserialize a tree written by `to_bytes`, zero-padding its points to `dim` dimensions."""
        arrays = dict(np.load(io.BytesIO(serialized)))
        padding = dim - arrays["points"].shape[1]
        return cls(
            **arrays | {"points": np.pad(arrays["points"], ((0, 0), (0, padding)))}
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for a binary column, downcasting points to the smallest safe dtype."""
        min_dtype = np.min_scalar_type(-int(np.abs(self.points).max(initial=0)) - 1)
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self) | {"points": self.points.astype(min_dtype)})
        return buffer.getvalue()

    def rows(self, node: int) -> slice:
        """Return the slice of points in a node's subtree."""
        return slice(self.firsts[node], self.ends[node])

    def children(self, node: int) -> list[int]:
        """Return the direct children of a node."""
        return list(range(self.child_offsets[node], self.child_offsets[node + 1]))


def _assign_to_net(
    vectors: np.ndarray, members: np.ndarray, center: int, distances: np.ndarray
) -> np.ndarray:
    """Assign each member to its nearest center in a farthest-first net seeded with `center`.

    Members are assigned -1 if their cluster is too small or contains the whole node.
    """
    points = vectors[members]
    sq_distances = distances**2
    sq_norms = (points**2).sum(axis=1)
    sq_radius = sq_distances.max() / _SCALE_BASE**2
    assignments = np.full(members.size, center)
    while sq_distances[farthest := sq_distances.argmax()] > sq_radius:
        new_sq_distances = (
            sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        )
        new_sq_distances[farthest] = 0
        assignments[new_sq_distances < sq_distances] = members[farthest]
        sq_distances = np.minimum(sq_distances, new_sq_distances)
    cluster_sizes = np.bincount(assignments)[assignments]
    return np.where(
        (cluster_sizes < _MIN_CHILD_SIZE) | (cluster_sizes == members.size),
        -1,
        assignments,
    )


class TopKSearch:
    """Running top-`k` scores for a tree of queries, used to prune each subsequent data tree."""

    def __init__(self, queries: CoverTree, k: int) -> None:
        self.queries, self.scored_pairs = queries, 0
        self._scores = np.full((queries.ids.size, k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def visit(self, data: CoverTree) -> None:
        """Traverse the query and data trees together, most promising node pair first."""
        stack = [(np.inf, 0, 0)]
        while stack:
            bound, query_node, data_node = stack.pop()
            # Do not prune ties: an equal score can still win the tie-break on id.
            if bound < self._scores[self.queries.rows(query_node), -1].min():
                continue
            query_children = self.queries.children(query_node)
            data_children = data.children(data_node)
            if query_children or data_children:
                stack += self._bounded_pairs(
                    query_children or [query_node], data, data_children or [data_node]
                )
            else:
                self._score(query_node, data, data_node)

    def best(self) -> dict[str, np.ndarray]:
        """Return the current top-k results as `query_id`, `vec_id` and `score` columns."""
        rows, ranks = np.nonzero(self._scores > _NO_SCORE)
        return {
            "query_id": self.queries.ids[rows],
            "vec_id": self._ids[rows, ranks],
            "score": self._scores[rows, ranks],
        }

    def _bounded_pairs(
        self, query_nodes: list[int], data: CoverTree, data_nodes: list[int]
    ) -> list[tuple]:
        """Return (score upper bound, query node, data node) tuples, most promising last."""
        queries = self.queries
        p = queries.points[queries.centers[query_nodes]].astype(np.float64)[:, None]
        q = data.points[data.centers[data_nodes]].astype(np.float64)
        p_radius = queries.radii[query_nodes][:, None]
        q_radius = data.radii[data_nodes]
        p_norm = np.linalg.norm(p, axis=-1)
        q_norm = np.linalg.norm(q, axis=-1)
        sq_norm_sums = (
            queries.norms[query_nodes][:, None] ** 2 + data.norms[data_nodes] ** 2
        )
        center_scores = p[:, 0] @ q.T
        radius_bounds = (
            center_scores + p_radius * q_norm + q_radius * p_norm + p_radius * q_radius
        )
        min_distances = np.maximum(
            np.linalg.norm(p - q, axis=-1) - p_radius - q_radius, 0
        )
        bounds = (
            np.minimum(radius_bounds, (sq_norm_sums - min_distances**2) / 2)
            + _TOLERANCE * sq_norm_sums
        )
        rows, cols = np.unravel_index(
            np.argsort(center_scores, axis=None), center_scores.shape
        )
        return list(
            zip(
                bounds[rows, cols],
                np.take(query_nodes, rows),
                np.take(data_nodes, cols),
            )
        )

    def _score(self, query_node: int, data: CoverTree, data_node: int) -> None:
        query_rows = self.queries.rows(query_node)
        data_rows = data.rows(data_node)
        # float64 matmul is much faster than int64, and is exact for integers up to 2**53.
        dtype = (
            np.float64
            if self.queries.norms[query_node] * data.norms[data_node] < 2**52
            else np.int64
        )
        scores = (
            self.queries.points[query_rows].astype(dtype)
            @ data.points[data_rows].astype(dtype).T
        )
        scores, ids = scores.astype(np.int64), np.broadcast_to(
            data.ids[data_rows], scores.shape
        )
        scores[self.queries.ids[query_rows, None] == ids] = _NO_SCORE
        self.scored_pairs += scores.size
        improved = np.flatnonzero(scores.max(axis=1) >= self._scores[query_rows, -1])
        update_rows = query_rows.start + improved
        scores = np.hstack([self._scores[update_rows], scores[improved]])
        ids = np.hstack([self._ids[update_rows], ids[improved]])
        top_k = (
            np.arange(update_rows.size)[:, None],
            np.lexsort((ids, -scores))[:, : self._ids.shape[1]],
        )
        self._scores[update_rows], self._ids[update_rows] = scores[top_k], ids[top_k]
