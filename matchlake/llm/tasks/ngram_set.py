"""A hash set of word n-grams. Matches are verified against the text to rule out collisions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchlake.llm.tasks.arrays import (
    flag_run_starts,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
    merge_overlapping_spans,
)
from matchlake.llm.tasks.text import (
    LETTERS_AND_DIGITS,
    SpanHasher,
    TextBatch,
    WordSpans,
)

_PREFILTER_BITS = 24


class NgramSet(NamedTuple):
    """The distinct n-grams of a set of benchmark items, sorted by hash.

    N-gram ``i`` is ``text[starts[i]:ends[i]]``. ``screen`` is a bitmap prefilter on the leading
    bits of the hashes, which lets most corpus n-grams skip the binary search.
    """

    sizes: list[int]
    screen: np.ndarray
    hashes: np.ndarray
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, ngram_size: int) -> NgramSet:
        """Build the set. A non-empty item under ``ngram_size`` words yields one shorter n-gram."""
        words = TextBatch.of(texts).words(LETTERS_AND_DIGITS).normalised()
        word_counts = np.diff(words.bounds)
        sizes = np.minimum(word_counts, ngram_size)
        ngram_counts = np.where(word_counts > 0, word_counts - sizes + 1, 0)
        first_word = concat_ranges(words.bounds[:-1], ngram_counts)
        starts = words.starts[first_word]
        ends = words.ends[first_word + np.repeat(sizes, ngram_counts) - 1]
        hashes = SpanHasher(words.data)(starts, ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        ends = ends[order]
        text = words.data.tobytes()

        is_new = flag_run_starts(hashes)
        same_hash = np.flatnonzero(~is_new)
        previous = same_hash - 1
        is_new[same_hash] = ~_spans_equal(
            text,
            starts[same_hash],
            ends[same_hash],
            text,
            starts[previous],
            ends[previous],
        )
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_leading_bits(hashes)] = True
        encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
        return cls(
            sizes=np.unique(sizes[word_counts > 0]).tolist(),
            screen=np.packbits(prefilter, bitorder="little"),
            hashes=hashes[is_new],
            text=text,
            starts=starts[is_new],
            ends=ends[is_new],
            item_bounds=np.append(np.flatnonzero(is_new), len(is_new)),
            items=np.repeat(encoded_ids.indices.to_numpy(), ngram_counts)[order],
            item_ids=encoded_ids.dictionary,
        )

    def scan(self, texts: TextBatch) -> pa.StructArray:
        """Return each text's word count, matched word and byte spans, and matched item IDs."""
        words = texts.words(LETTERS_AND_DIGITS)
        match_starts, match_ends, ngram_indices = self._occurrences(words.normalised())
        span_starts, span_ends = merge_overlapping_spans(match_starts, match_ends)
        span_offsets = np.searchsorted(span_starts, words.bounds)
        byte_spans = to_struct_array(
            start=words.starts[span_starts], end=words.ends[span_ends - 1]
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            word_spans=to_list_array(
                to_struct_array(start=span_starts, end=span_ends), span_offsets
            ),
            byte_spans=to_list_array(byte_spans, span_offsets),
            items=self._items(
                parent_indices(words.bounds)[match_starts],
                ngram_indices,
                len(words.bounds) - 1,
            ),
        )

    def _occurrences(self, words: WordSpans) -> np.ndarray:
        """Return verified matches as three rows: start word, exclusive end word, n-gram index."""
        hash_spans = SpanHasher(words.data)
        text = words.data.tobytes()
        matches = [np.zeros((3, 0), np.int64)]
        for size in self.sizes:
            first_word = words.windows(size)
            starts = words.starts[first_word]
            ends = words.ends[first_word + size - 1]
            hashes = hash_spans(starts, ends)
            prefixes = _leading_bits(hashes)
            candidates = np.flatnonzero(
                self.screen[prefixes >> 3] >> (prefixes & 7) & 1
            )
            lower_bounds = np.searchsorted(self.hashes, hashes[candidates], "left")
            hit_counts = (
                np.searchsorted(self.hashes, hashes[candidates], "right") - lower_bounds
            )
            hits = np.repeat(candidates, hit_counts)
            ngram_indices = concat_ranges(lower_bounds, hit_counts)
            is_match = _spans_equal(
                text,
                starts[hits],
                ends[hits],
                self.text,
                self.starts[ngram_indices],
                self.ends[ngram_indices],
            )
            matches.append(
                np.stack([first_word[hits], first_word[hits] + size, ngram_indices])[
                    :, is_match
                ]
            )
        return np.concatenate(matches, axis=1)

    def _items(
        self, text_indices: np.ndarray, ngram_indices: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text_indices, ngram_indices = _distinct_pairs(text_indices, ngram_indices)
        item_counts = (
            self.item_bounds[ngram_indices + 1] - self.item_bounds[ngram_indices]
        )
        item_indices = self.items[
            concat_ranges(self.item_bounds[ngram_indices], item_counts)
        ]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, item_counts), item_indices
        )
        return to_list_array(
            self.item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(n_texts + 1)),
        )


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major << 32 | minor), 1 << 32)


def _spans_equal(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    other_text: bytes,
    other_starts: np.ndarray,
    other_ends: np.ndarray,
) -> np.ndarray:
    span_pairs = zip(map(slice, starts, ends), map(slice, other_starts, other_ends))
    return np.fromiter(
        (text[span] == other_text[other_span] for span, other_span in span_pairs),
        bool,
        len(starts),
    )
