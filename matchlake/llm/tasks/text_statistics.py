"""Language-agnostic text statistics: character, word and line counts, and derived ratios."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_uppercase, digits, punctuation

import numpy as np

from matchlake.llm.tasks.arrays import count_per_list, parent_indices
from matchlake.llm.tasks.text import NON_WHITESPACE, TextBatch, WordSpans, factorize

REPEAT_WINDOW = 8

_SMOOTHING_WORDS = 50
_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
# Byte values included in each character count. Code points are counted by their UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if NON_WHITESPACE[b] and not 0x80 <= b < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
    "n_stops": b".?",
    "n_exclamations": b"!",
}

COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
)

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
}

FEATURES = (*RATIOS, "log_words")


def count(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute exact ``COUNT_COLUMNS`` per text, comparing words and lines by value, not by hash."""
    n_texts = len(texts.bounds) - 1
    byte_counts = np.bincount(
        parent_indices(texts.bounds) << 8 | texts.data, minlength=n_texts << 8
    )
    byte_counts = byte_counts.reshape(n_texts, 256)
    counts = {
        name: byte_counts[:, list(members)].sum(axis=1)
        for name, members in _CHARACTER_CLASSES.items()
    }

    words = texts.words(NON_WHITESPACE)
    codes = _factorize_per_text(words)
    counts["n_words"] = np.diff(words.bounds)
    counts["n_distinct_words"] = count_per_list(
        _is_first_occurrence(codes), words.bounds
    )
    counts["n_stutters"] = count_per_list(np.diff(codes, prepend=-1) == 0, words.bounds)
    counts["n_repeat_words"] = count_per_list(
        _in_repeated_window(words, codes), words.bounds
    )
    counts["n_top_word"] = np.zeros(n_texts, np.int64)
    np.maximum.at(
        counts["n_top_word"], parent_indices(words.bounds), np.bincount(codes)[codes]
    )

    lines = texts.words(_NOT_NEWLINE)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate = has_word & ~_is_first_occurrence(_factorize_per_text(lines))
    counts["n_lines"] = count_per_list(has_word, lines.bounds)
    counts["n_dup_lines"] = count_per_list(is_duplicate, lines.bounds)
    return {name: counts[name] for name in COUNT_COLUMNS}


def compute_ratios(
    counts: Mapping[str, np.ndarray], names: Iterable[str]
) -> np.ndarray:
    """Compute the named ``RATIOS``, with one row per text. 0/0 is treated as 0."""
    pairs = map(RATIOS.get, names)
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in pairs
        ]
    )


def compute_smoothed_ratios(
    counts: Mapping[str, np.ndarray], names: Iterable[str], prior: np.ndarray
) -> np.ndarray:
    """Shrink ratios toward ``prior`` using a word pseudocount, since short texts are noisy."""
    weights = counts["n_words"] / (counts["n_words"] + _SMOOTHING_WORDS)
    return prior + weights[:, None] * (compute_ratios(counts, names) - prior)


def features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the matrix of all ``FEATURES``, with one row per text."""
    return np.column_stack(
        [compute_ratios(counts, RATIOS), np.log1p(counts["n_words"])]
    )


def _factorize_per_text(words: WordSpans) -> np.ndarray:
    """Assign an integer code to each distinct (text, word) pair, in order of first appearance."""
    return factorize(parent_indices(words.bounds) << 32 | words.codes())


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(words: WordSpans, codes: np.ndarray) -> np.ndarray:
    """Flag words covered by a repeated n-gram, using prefix doubling for collision-free codes."""
    n_words, ngram_size = len(codes), 1
    while ngram_size < REPEAT_WINDOW:
        step = min(ngram_size, REPEAT_WINDOW - ngram_size)
        codes = factorize(codes[:-step] << 32 | codes[step:])
        ngram_size = ngram_size + step
    ngram_starts = words.windows(REPEAT_WINDOW)
    repeated_starts = ngram_starts[
        np.bincount(codes[ngram_starts])[codes[ngram_starts]] > 1
    ]
    covered_until = np.zeros(n_words, np.int64)
    covered_until[repeated_starts] = repeated_starts + REPEAT_WINDOW
    return np.maximum.accumulate(covered_until) > np.arange(n_words)
