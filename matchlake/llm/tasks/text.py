"""Vectorized word splitting and substring hashing for batches of UTF-8 text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchlake.llm.tasks.arrays import to_binary_array, sizes_to_offsets, concat_ranges

# Lookup tables of word characters, with one flag per byte value. Both include all non-ASCII bytes.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)

_HASH_BASE = 0x9E3779B97F4A7C15


class TextBatch(NamedTuple):
    """A batch of texts stored as one contiguous byte buffer with offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBatch:
        """Create a batch from an Arrow string or binary array, treating nulls as empty texts."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
            : len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in a class such as ``NON_WHITESPACE``."""
        return np.frombuffer(self.data.tobytes().translate(byte_class), bool)

    def words(self, byte_class: bytes) -> WordSpans:
        """Find the maximal runs of bytes in ``byte_class``, without crossing text boundaries."""
        word_mask = self.flags(byte_class)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return WordSpans(
            self.data, word_mask, starts, ends, np.searchsorted(starts, self.bounds)
        )


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``; ``bounds`` holds the index of each text's first word."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def normalised(self) -> WordSpans:
        """Return the words with ASCII letters lowercased and exactly one space after each word."""
        sizes = self.ends - self.starts
        offsets = sizes_to_offsets(sizes + 1)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[word_mask] = np.frombuffer(
            self.data[self.inside].tobytes().lower(), np.uint8
        )
        return WordSpans(data, word_mask, offsets[:-1], offsets[1:] - 1, self.bounds)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one integer code per distinct word."""
        return factorize(
            to_binary_array(
                self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
            )
        )


class SpanHasher:
    """Polynomial rolling hash that hashes any span of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * (data + np.uint16(1)), out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(
            pow(_HASH_BASE, -len(data), 1 << 64)
        )

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return scramble(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bit-mixing hash finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
