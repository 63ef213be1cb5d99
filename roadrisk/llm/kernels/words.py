"""Batch word tokenization and 64-bit hashing of words and word n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from roadrisk.llm.kernels.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    unpack_binary,
)

# Lookup tables of the byte values that belong to a word. Bytes >= 128 encode non-ASCII characters.
_NOT_BLANK = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_A), (27, _MIX_B)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of `width` symbols by recursive doubling."""
    if width == 1:
        return symbols
    half = width // 2
    ngrams = ngram_hashes(symbols, half)
    ngrams = ngrams[:-half] * np.uint64(pow(_GOLDEN, half, 2**64)) + ngrams[half:]
    return (
        ngrams[:-1] * np.uint64(_GOLDEN) + symbols[width - 1 :] if width % 2 else ngrams
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges of `data`. `offsets` delimits each text's words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: ArrowColumn) -> "Words":
        """Split on ASCII whitespace, without normalization."""
        return cls._split(texts, _NOT_BLANK, _NOT_BLANK)

    @classmethod
    def folded(cls, texts: ArrowColumn) -> "Words":
        """Split into lowercase words, dropping ASCII punctuation."""
        return cls._split(pc.utf8_lower(texts), _ALPHANUMERIC, _ALPHANUMERIC)

    @classmethod
    def with_marks(cls, texts: ArrowColumn) -> "Words":
        """Split into alphanumeric runs, with each punctuation mark as a separate token."""
        return cls._split(texts, _NOT_BLANK, _ALPHANUMERIC)

    @classmethod
    def whole(cls, texts: ArrowColumn) -> "Words":
        """Treat each text as a single word."""
        data, offsets = unpack_binary(texts)
        return cls(data, offsets, offsets[:-1], offsets[1:], np.arange(offsets.size))

    @classmethod
    def _split(
        cls, texts: ArrowColumn, token_table: bytes, joinable_table: bytes
    ) -> "Words":
        data, text_offsets = unpack_binary(texts)
        raw = data.tobytes()
        in_token = np.frombuffer(raw.translate(token_table), bool)
        is_joinable = (
            in_token
            if joinable_table == token_table
            else np.frombuffer(raw.translate(joinable_table), bool)
        )
        is_boundary = np.ones(data.size + 1, bool)
        is_boundary[1:-1] = ~(is_joinable[:-1] & is_joinable[1:])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_token & is_boundary[:-1])
        ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        sums = mix64(self.heads()) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_indices = concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunks = self._load(
            self.starts[word_indices] + 8 * chunk_indices, self.ends[word_indices]
        )
        chunks = mix64(chunks ^ mix64(chunk_indices.view(np.uint64)))
        sums[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(sums)

    def characters(
        self, byte_positions: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets from the start of their texts."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[row_indices]
        n_skipped = np.searchsorted(
            continuation_bytes, byte_positions
        ) - np.searchsorted(continuation_bytes, text_starts)
        return byte_positions - text_starts - n_skipped

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        unaligned_view = np.ndarray(self.data.size + 1, "<u8", padded, strides=1)
        return unaligned_view[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the offsets that delimit the texts.

    A text with fewer than `width` words has a single shingle made of all its words.
    """
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    ngrams = np.concatenate([ngram_hashes(hashes, width), np.zeros(width, np.uint64)])
    for length in range(1, width):
        starts = words.offsets[:-1][lengths == length]
        sequences = hashes[(starts[:, None] + np.arange(length)).ravel()]
        ngrams[starts] = ngram_hashes(sequences, length)[::length]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = mix64(ngrams[concat_ranges(words.offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for row_shingles in np.split(shingles, offsets[1:-1]):
        row_shingles.sort()
    distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
