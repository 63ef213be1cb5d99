"""Text tokenization with a per-word cache to avoid re-encoding repeated words."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from roadrisk.llm.kernels.arrays import (
    lengths_to_offsets,
    pack_binary,
    chunk_row_ranges,
    unpack_binary,
)
from roadrisk.llm.kernels.words import Words, mix64

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 20
_COLUMNS = np.arange(8)
_BYTES_PER_CALL = 4096

# Lookup table of the byte values that can start a UTF-8 whitespace character.
_MAY_BE_BLANK = np.array(
    [byte <= 0x20 or byte in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class Encoder:
    """Encodes texts to token ids using a `tokenizers` definition, without adding special tokens.

    Byte-level BPE never merges across the space before a word, so the ids of recent words are
    stored in a fixed-size cache. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._definition, self._token_bytes = tokenizer_json, _bytes_per_token(
            self._tokenizer
        )
        self._hashes = np.zeros(_WORD_CACHE_SIZE, np.uint64)
        self._counts = np.zeros(_WORD_CACHE_SIZE, np.uint8)
        self._ids = np.zeros((_WORD_CACHE_SIZE, _COLUMNS.size), ID_TYPE)

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = unpack_binary(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(data.size + 1, bool)
        is_boundary[spaces[~_MAY_BE_BLANK[data[spaces + 1]]]] = is_boundary[offsets] = (
            True
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._recall(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids in the cache, encoding and caching any misses."""
        words = Words.whole(distinct_words)
        hashes = words.hashes()
        slots = (mix64(hashes + words.heads()) % _WORD_CACHE_SIZE).view(np.int64)
        is_cached = self._hashes[slots] == hashes
        second_bytes = words.data[np.minimum(words.starts + 1, words.ends - 1)]
        is_joinable = (words.data[words.starts] == ord(" ")) & ~_MAY_BE_BLANK[
            second_bytes
        ]
        joinable_misses, other_misses = (
            np.flatnonzero(~is_cached & mask) for mask in (is_joinable, ~is_joinable)
        )

        counts = self._counts[slots[is_cached]]
        cached_ids = pack_binary(
            self._ids[slots[is_cached]][_COLUMNS < counts[:, None]],
            lengths_to_offsets(counts),
        )
        joined_ids = pack_binary(
            *self._encode_joined(distinct_words.take(joinable_misses))
        )
        other_ids = pack_binary(*self._encode_whole(distinct_words.take(other_misses)))
        misses = np.append(joinable_misses, other_misses)
        new_ids = pa.concat_arrays([joined_ids, other_ids])
        self._remember(slots[misses], hashes[misses], *unpack_binary(new_ids, ID_TYPE))
        order = np.argsort(np.append(np.flatnonzero(is_cached), misses), kind="stable")
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _remember(
        self,
        slots: np.ndarray,
        hashes: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        counts = np.diff(offsets)
        indices = np.unique(slots, return_index=True)[1]
        indices = indices[counts[indices] <= _COLUMNS.size]
        self._hashes[slots[indices]], self._counts[slots[indices]] = (
            hashes[indices],
            counts[indices],
        )
        self._ids[slots[indices]] = ids.take(
            offsets[indices, None] + _COLUMNS, mode="clip"
        )

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, recovering word offsets from token byte lengths."""
        data, offsets = unpack_binary(words)
        chunk_offsets = offsets[
            [0, *(end for _, end in chunk_row_ranges(offsets, _BYTES_PER_CALL))]
        ]
        ids, _ = self._encode_whole(pack_binary(data, chunk_offsets))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None if words cannot be encoded independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    preserves_word_boundaries = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(t.lstrip or t.rstrip or " " in t.content for t in added_tokens)
        and all(token.content.isascii() for token in added_tokens)
    )
    if not preserves_word_boundaries:
        return None
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
