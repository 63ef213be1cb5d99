"""Conversion between character spans and per-token tags."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roadrisk.llm.kernels.arrays import (
    ArrowColumn,
    offsets_to_row_indices,
    run_offsets,
    build_struct_list_array,
)
from roadrisk.llm.kernels.words import Words


def tags_from_spans(
    words: Words, spans: ArrowColumn, kinds: Sequence[str]
) -> np.ndarray:
    """Tag each token with the 1-based kind index of the span it starts in, or 0 if there is none."""
    token_starts = words.characters(words.starts, offsets_to_row_indices(words.offsets))
    tags = np.zeros(token_starts.size, np.int64)
    for row_start, row_end, row_spans in zip(
        words.offsets, words.offsets[1:], spans.to_pylist()
    ):
        for span in row_spans or ():
            lo, hi = row_start + np.searchsorted(
                token_starts[row_start:row_end], [span["start"], span["end"]]
            )
            tags[lo:hi] = kinds.index(span["kind"]) + 1
    return tags


def spans_from_tags(words: Words, tags: np.ndarray, kinds: Sequence[str]) -> pa.Array:
    """Convert each text's runs of equal nonzero tags to (kind, start, end) spans in code points."""
    row_indices = offsets_to_row_indices(words.offsets)
    runs = run_offsets(tags, row_indices)
    tagged_runs = np.flatnonzero(tags[runs[:-1]])
    first_tokens = runs[tagged_runs]
    last_tokens = runs[tagged_runs + 1] - 1
    return build_struct_list_array(
        np.searchsorted(first_tokens, words.offsets),
        kind=pa.array(kinds, pa.string()).take(tags[first_tokens] - 1),
        start=words.characters(words.starts[first_tokens], row_indices[first_tokens]),
        end=words.characters(words.ends[last_tokens], row_indices[last_tokens]),
    )
