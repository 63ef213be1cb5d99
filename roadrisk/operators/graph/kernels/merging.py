"""Local connected components over batches of edges."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def make_link_merger(edges_per_batch: int) -> Callable[[Batches], Batches]:
    """Return a `mapInArrow` function that labels components per roughly `edges_per_batch` edges."""

    def merge_partition(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_batch):
                buffer.append(batch.slice(start, edges_per_batch))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edges_per_batch:
                    yield _label_local_components(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield _label_local_components(pa.Table.from_batches(buffer))

    return merge_partition


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the minimum id in its component, using vectorized union-find."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    a, b = np.split(endpoints, 2)
    parent = np.arange(ids.size)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.record_batch({"member": ids, "piece": ids[parent]})
