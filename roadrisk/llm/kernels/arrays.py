"""Utilities for ragged arrays, represented as flat values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]
ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each flat position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(columns[0].size + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the first index of each key in `sorted_values`, or -1 if it is absent."""
    if not sorted_values.size:
        return np.full(keys.shape, -1)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterable[tuple[int, int]]:
    """Return (start, end) row ranges that each contain about `chunk_size` values."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's raw values into a binary column, which Spark transfers as opaque bytes."""
    values = np.ascontiguousarray(values)
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * bytes_per_value),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), offsets.size - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: ArrowColumn, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an array-of-structs column from row offsets and flat field values."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def rebatch_by_key(batches: Batches, key: str, min_rows: int) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key`, splitting at the first key boundary after `min_rows` rows."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        boundaries = run_offsets(buffer[key].to_numpy())[:-1]
        start = 0
        while (idx := np.searchsorted(boundaries, start + min_rows)) < boundaries.size:
            yield buffer.slice(start, boundaries[idx] - start)
            start = boundaries[idx]
        buffer = buffer.slice(start)
    if buffer is not None and buffer.num_rows:
        yield buffer
