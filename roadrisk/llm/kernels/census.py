"""Approximate fingerprint counting across shards, using about four bytes per fingerprint.

A fingerprint is keyed by its bucket and its low 32 bits. Colliding fingerprints are counted
together, so a count may be overestimated (equally in every shard) but is never underestimated.
"""

import numpy as np
import pyarrow as pa

from roadrisk.llm.kernels.arrays import find, pack_binary, run_offsets, unpack_binary

_LOW_32_MASK = 2**32 - 1


def count_shard_fingerprints(fingerprints: np.ndarray, buckets: int) -> pa.Table:
    """Count each distinct fingerprint in a shard, returning one row per `bucket`."""
    keys, counts = np.unique(
        _to_bucketed_keys(fingerprints, buckets), return_counts=True
    )
    offsets = run_offsets(keys >> 32)
    bucket_ids = (keys[offsets[:-1]] >> 32).astype(np.int32)
    return pa.table({"bucket": bucket_ids, **_pack_counts(keys, counts, offsets)})


def merge_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum one bucket's counts across shards and return each shard's keys with totals above 1."""
    (keys, offsets), (counts, _) = (
        unpack_binary(bucket[name], np.uint32) for name in ("keys", "counts")
    )
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(keys.size, dtype=np.uint64)
    )
    order = (indexed_keys & _LOW_32_MASK).view(np.int64)
    key_offsets = run_offsets(indexed_keys >> 32)
    totals = np.empty(keys.size, np.int64)
    totals[order] = np.add.reduceat(
        counts[order], key_offsets[:-1], dtype=np.int64
    ).repeat(np.diff(key_offsets))
    duplicate_indices = np.flatnonzero(totals > 1)
    duplicate_offsets = np.searchsorted(duplicate_indices, offsets)
    packed_totals = _pack_counts(
        keys[duplicate_indices], totals[duplicate_indices], duplicate_offsets
    )
    result = pa.table(
        {"shard": bucket["shard"], "bucket": bucket["bucket"], **packed_totals}
    )
    return result.filter(np.diff(duplicate_offsets) > 0)


def lookup_frequencies(
    answers: pa.Table, buckets: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Look up the global frequency of each fingerprint in a shard.

    `answers` holds the shard's rows from `merge_bucket_counts`. Missing keys have a frequency of 1.
    """
    answers = answers.sort_by("bucket")
    (keys, offsets), (totals, _) = (
        unpack_binary(answers[name], np.uint32) for name in ("keys", "counts")
    )
    keys = (
        answers["bucket"].to_numpy().astype(np.uint64).repeat(np.diff(offsets)) << 32
        | keys
    )
    return np.append(totals, 1)[find(keys, _to_bucketed_keys(fingerprints, buckets))]


def _to_bucketed_keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    return (fingerprints >> 32) * buckets >> 32 << 32 | fingerprints & _LOW_32_MASK


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    counts = np.minimum(counts, _LOW_32_MASK).astype(np.uint32)
    return {
        "keys": pack_binary(keys.astype(np.uint32), offsets),
        "counts": pack_binary(counts, offsets),
    }
