"""Packing tokenized documents into training sequences with first-fit decreasing bin packing."""

import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadrisk.llm.corpus import (
    broadcast,
    group_by_partition,
    doc_id,
    split_batch,
    valid_utf8_text,
)
from roadrisk.llm.kernels.arrays import Batches, pack_binary, concat_ranges, run_offsets
from roadrisk.llm.kernels.encoding import ID_TYPE, Encoder
from roadrisk.llm.kernels.first_fit import first_fit

SEQUENCE_LENGTH = 1024
DOCUMENTS_PER_GROUP = 8192

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, copy bigint"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split documents longer than `capacity` into pieces.

    Each piece has `doc_id`, `start` and `length` in tokens, the document's `doc_tokens`, and its
    `ids` as little-endian 32-bit integers. A null or empty text yields one piece with only `eos_id`.
    Rows with a null or duplicate id are all kept; `copy` numbers those within the same batch and
    acts as a salt to spread them across groups. The tokenizer defaults to
    `$TOKENIZER_DIR/byte_bpe_50k.json` and is read only on the driver.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    # Broadcast the encoder so that all tasks on a worker share one instance and its word cache.
    encoder = broadcast(docs.sparkSession, Encoder(path.read_text(encoding="utf-8")))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in split_batch(batch):
                yield _build_piece_batch(
                    rows["doc_id"],
                    *encoder.value.encode(rows["text"]),
                    capacity,
                    eos_id
                )

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def compute_num_groups(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups. Larger groups need less padding but more memory."""
    return max(1, math.ceil(docs.count() / documents_per_group))


def pack_pieces(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Documents are hash-partitioned into `groups`, regardless of source or content. Each group is
    packed independently, longest piece first, with ties broken by ascending id and start. Sequence
    ids are unique but not consecutive. Other columns are carried through the shuffle, so drop `ids`
    first if only the packing plan is needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        bins, offsets = first_fit(group["length"].to_numpy(), capacity)
        sequence_ids = bins * groups + group["sequence_id"].to_numpy()
        group = group.drop_columns("sequence_id")
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    # A group's id is also the id of its first sequence.
    group_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "copy"), groups).cast("int")
    grouped = group_by_partition(
        pieces.withColumn("sequence_id", group_id), "sequence_id", groups
    )
    return grouped.applyInArrow(pack_group, schema).drop("copy")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `pieces` (offset, doc_id, start, length) and `ids`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    eos_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], eos_id)
    offsets = offsets + np.arange(offsets.size)
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(token_counts.size), piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.minimum(token_counts[doc_indices] - starts, capacity),
            "doc_tokens": token_counts[doc_indices],
            "ids": pack_binary(
                token_ids, np.append(offsets[doc_indices] + starts, token_ids.size)
            ),
            "copy": _count_prior_occurrences(doc_ids.fill_null(-1).to_numpy())[
                doc_indices
            ],
        }
    )


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    counts = np.empty_like(order)
    counts[order] = concat_ranges(0, np.diff(run_offsets(values[order])))
    return counts
