"""Serialize a region's arcs into compressed blobs, which are far cheaper to shuffle than rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_ARC_BATCH_SIZE = 250_000


def pack_arcs(
    batches: Iterator[pa.RecordBatch],
    shared: Sequence[str],
    at_a_time: int = _ARC_BATCH_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Group arcs by the `shared` columns and serialize the other columns into an `arcs` blob.

    Only about `at_a_time` arcs are buffered, so one group may span several output rows.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= at_a_time:
            yield from _pack_arc_groups(
                pa.Table.from_batches(buffer), shared
            ).to_batches()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from _pack_arc_groups(pa.Table.from_batches(buffer), shared).to_batches()


def unpack_arcs(packed: pa.Table) -> pa.Table:
    """Deserialize the blobs produced by `pack_arcs` into a single table of arcs."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(blob.as_py(), options=options) for blob in packed["arcs"]
    )
    return pa.concat_tables(stream.read_all() for stream in streams)


def _pack_arc_groups(arcs: pa.Table, shared: Sequence[str]) -> pa.Table:
    indexed_keys = arcs.select(shared).append_column("row", [np.arange(arcs.num_rows)])
    groups = indexed_keys.group_by(shared, use_threads=False).aggregate(
        [("row", "list")]
    )
    payload = arcs.drop_columns(shared).combine_chunks()
    blobs = [
        _compress_arcs(payload.take(indices.values)) for indices in groups["row_list"]
    ]
    return groups.select(shared).append_column("arcs", [blobs])


def _compress_arcs(arcs: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, arcs.schema, options=options) as writer:
        writer.write_table(
            arcs.sort_by([("cell", "ascending"), ("node_id", "ascending")])
        )
    return sink.getvalue().to_pybytes()
