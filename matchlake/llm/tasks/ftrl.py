"""Logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.tasks.arrays import flag_run_starts, parent_indices, rechunk
from matchlake.llm.tasks.text import (
    LETTERS_AND_DIGITS,
    SpanHasher,
    TextBatch,
    WordSpans,
    scramble,
)

WEIGHTS_SCHEMA = "feature bigint, weight double"

# Word offsets for each n-gram type: unigrams, bigrams, and bigrams that skip one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Longer words also emit prefixes of these byte lengths, so that inflected forms share features.
STEM_BYTES = (5, 7)
BIAS_FEATURE = 0

# A feature ID is its 1-based feature type followed by this many bits of its hash.
_HASH_BITS = 32
_STEM_KIND = len(NGRAM_OFFSETS) + 1
_FEATURE_BITS = _HASH_BITS + _STEM_KIND.bit_length()
# Texts with more features than this are scaled down, so that noise cannot add up to a false
# positive. The scale has a floor, so that benign text cannot dilute a toxic phrase indefinitely.
_UNDAMPED_FEATURES, _MOST_DAMPING = 300, 0.25
_BIAS_VALUE = 3.0


class TrainingConfig(NamedTuple):
    """Training hyperparameters; ``alpha``, ``beta``, ``l1`` and ``l2`` are as in the paper."""

    alpha: float = 2.0
    beta: float = 3.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 10
    # Small samples are trained for extra epochs, because weights need enough updates to grow.
    min_steps: int = 7500
    # Fraction of a positive text's features dropped per step, so one toxic phrase is sufficient.
    dropout: float = 0.6
    # Feature value of a multi-word n-gram relative to a unigram.
    pair_value: float = 0.3
    # Additive smoothing for a feature's positive and negative document counts in their ratio.
    smoothing: float = 4.0


class SparseModel(NamedTuple):
    """The features with non-zero weights, sorted by ascending feature ID."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        indices, damping, offsets = _encode(texts, self.features)
        contributions = self.weights[indices] * damping
        return _sigmoid(
            np.bincount(parent_indices(offsets), contributions, len(offsets) - 1)
        )


def train(
    training: TrainingConfig, max_bytes: int, labelled: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on (``text``, ``label``) rows, using roughly the first ``max_bytes`` of text."""
    batches, total_bytes = [], 0
    for batch in rechunk(labelled, "text"):
        if total_bytes < max_bytes:
            batches.append(batch)
        total_bytes += batch["text"].nbytes
    if not batches:
        return
    labels = np.concatenate([batch["label"].to_numpy() for batch in batches])
    features = _select_frequent_features(
        batch["text"].filter(pc.equal(batch["label"], 1)) for batch in batches
    )
    examples = []
    for batch in batches:
        indices, damping, offsets = _encode(TextBatch.of(batch["text"]), features)
        examples += zip(np.split(indices, offsets[1:-1]), damping[offsets[1:] - 1])
    feature_values = _log_count_ratios(features, examples, labels, training)
    weights = _train_ftrl(examples, labels, feature_values, training) * feature_values
    yield pa.record_batch(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


def extract_hashed_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature IDs, bias first, and the per-text offsets."""
    words = texts.words(LETTERS_AND_DIGITS).normalised()
    text_keys = np.arange(len(words.bounds)) << _FEATURE_BITS
    text_indices = parent_indices(words.bounds)
    keys = [text_keys[:-1] | BIAS_FEATURE]
    for feature_type, first_word, ngram_hashes in _iter_ngram_hashes(words):
        bucket = (ngram_hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        keys.append(
            text_keys[text_indices[first_word]] | feature_type << _HASH_BITS | bucket
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[flag_run_starts(keys)]
    return keys & (1 << _FEATURE_BITS) - 1, keys.searchsorted(text_keys)


def _iter_ngram_hashes(
    words: WordSpans,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (feature type, first word indices, hashes) for each n-gram type and stem length."""
    hash_spans = SpanHasher(words.data)
    word_hashes = hash_spans(words.starts, words.ends)
    for feature_type, offsets in enumerate(NGRAM_OFFSETS, start=1):
        first_word = words.windows(offsets[-1] + 1)
        ngram_hashes = np.zeros(len(first_word), np.uint64)
        for offset in offsets:
            ngram_hashes = scramble(ngram_hashes + word_hashes[first_word + offset])
        yield feature_type, first_word, ngram_hashes
    for size in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        yield _STEM_KIND, long_words, hash_spans(
            words.starts[long_words], words.starts[long_words] + size
        )


def _train_ftrl(
    examples: list[tuple[np.ndarray, float]],
    labels: np.ndarray,
    feature_values: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    alpha, beta, l1, l2 = training[:4]
    z = np.zeros(len(feature_values))
    n = np.zeros(len(feature_values))

    def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
        """Compute weights from the paper's ``z`` (linear) and ``n`` (squared gradient) accumulators.

        Each coordinate has its own learning rate, and is zero unless ``abs(z_i)`` exceeds ``l1``.
        """
        return (z_i.clip(-l1, l1) - z_i) / ((beta + np.sqrt(n_i)) / alpha + l2)

    rng = np.random.default_rng(0)
    examples = [
        (indices[feature_values[indices] > 0], damping) for indices, damping in examples
    ]
    for _ in range(max(training.epochs, math.ceil(training.min_steps / len(examples)))):
        for example_index in rng.permutation(len(examples)):
            indices, damping = examples[example_index]
            if labels[example_index]:
                indices = indices[
                    (rng.random(len(indices)) >= training.dropout)
                    | (indices == BIAS_FEATURE)
                ]
            x, z_i, n_i = feature_values[indices], z[indices], n[indices]
            x[1:] *= damping
            weights = compute_weights(z_i, n_i)
            gradient = (_sigmoid(weights @ x) - labels[example_index]) * x
            n[indices] = new_n_i = n_i + gradient**2
            z[indices] = (
                z_i + gradient - (np.sqrt(new_n_i) - np.sqrt(n_i)) / alpha * weights
            )
    return compute_weights(z, n)


def _select_frequent_features(positive_texts: Iterable[pa.Array]) -> np.ndarray:
    """Select the bias and features in at least two positive texts; all others have value zero."""
    occurrences = np.concatenate(
        [extract_hashed_features(TextBatch.of(texts))[0] for texts in positive_texts]
    )
    features, counts = np.unique(occurrences, return_counts=True)
    return np.union1d(BIAS_FEATURE, features[counts > 1])


def _log_count_ratios(
    features: np.ndarray,
    examples: list[tuple[np.ndarray, float]],
    labels: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Compute each feature's positive-to-negative log-count ratio, floored at zero.

    This scaling is from Wang and Manning, "Baselines and Bigrams" (2012). Each positive count is
    reduced by one, so that the model cannot memorise a text by its rare words. Each negative count
    is raised by two standard errors, so that differences due to sampling noise are ignored.
    """
    counts = np.zeros((2, len(features)))
    for (indices, _), label in zip(examples, labels):
        counts[label, indices] += 1
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    neg_counts = (counts[0] + 2 * np.sqrt(counts[0])) / (1 - positive_rate)
    pos_counts = np.maximum(counts[1] - 1, 0) / positive_rate
    ratios = np.log(
        (pos_counts + training.smoothing) / (neg_counts + training.smoothing)
    ).clip(0)
    ratios[~np.isin(features >> _HASH_BITS, (1, _STEM_KIND))] *= training.pair_value
    ratios[0] = _BIAS_VALUE
    return ratios


def _encode(
    texts: TextBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary indices, damping factors and per-text offsets, dropping unknown features."""
    features, offsets = extract_hashed_features(texts)
    indices = vocabulary.searchsorted(features).astype(np.int32)
    matched = np.flatnonzero(np.append(vocabulary, -1)[indices] == features)
    text_damping = np.sqrt(_UNDAMPED_FEATURES / np.diff(offsets)).clip(_MOST_DAMPING, 1)
    offsets = matched.searchsorted(offsets)
    return (
        indices[matched],
        np.where(
            features[matched] == BIAS_FEATURE, 1, text_damping[parent_indices(offsets)]
        ),
        offsets,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))
