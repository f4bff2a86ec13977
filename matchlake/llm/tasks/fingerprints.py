"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from matchlake.llm.tasks.arrays import sizes_to_offsets, parent_indices, concat_ranges
from matchlake.llm.tasks.text import NON_WHITESPACE, TextBatch

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def simhash(texts: TextBatch, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's 64-bit SimHash: the bits set in over half its shingles' XXH64 hashes."""
    words = texts.words(NON_WHITESPACE).normalised()
    word_counts = np.diff(words.bounds)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    last_word = first_word + np.repeat(shingle_sizes, shingle_counts) - 1

    data = words.data.tobytes()
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], seed) for start, end in spans], "<u8"
    )

    # Building histograms of byte values takes one eighth of the work of counting each bit.
    histogram_offsets = parent_indices(sizes_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(word_counts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))
