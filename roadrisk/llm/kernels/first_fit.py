"""First-fit bin packing."""

import numpy as np


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the first bin it fits in, returning bin indices and offsets within bins.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree, so finding a bin and updating the tree are both O(log n).
    """
    num_leaves = 1 << max(lengths.size - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths.tolist():
        if length > capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return np.array(bins, np.int64), np.array(offsets, np.int64)
