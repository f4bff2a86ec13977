"""Plan which piece lengths are packed into the same sequence, using only the length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends on the sequence capacity, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The contents of a sequence, as (piece length, piece count) pairs.
Pattern = tuple[tuple[int, int], ...]

MAX_PATTERNS = 60_000
_SOLVER_ITERATIONS = 600


def plan_sequences(
    histogram: np.ndarray, max_patterns: int = MAX_PATTERNS
) -> Counter[Pattern]:
    """Return the number of sequences per pattern that packs exactly the pieces in ``histogram``.

    ``histogram[n]`` is the number of pieces of length ``n``; its last index is the capacity.
    """
    patterns = enumerate_full_patterns(histogram, max_patterns)
    plan, remaining = _round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(
    histogram: np.ndarray, max_patterns: int = MAX_PATTERNS
) -> np.ndarray:
    """Return rows of three descending lengths, each observed or 0, that fill a sequence exactly.

    The pattern count is quadratic in the capacity. Above ``max_patterns``, three-piece patterns
    are sampled uniformly, which still leaves many candidates for every length.
    """
    capacity = len(histogram) - 1
    lengths = np.union1d(0, np.flatnonzero(histogram))
    middle_counts = np.searchsorted(
        lengths, (capacity - lengths) // 2, "right"
    ) - np.arange(len(lengths))
    middle_counts = np.maximum(middle_counts, 0)
    sample_fraction = max_patterns / max(
        middle_counts.sum() * len(lengths) / capacity, 1
    )
    rng, rows = np.random.default_rng(0), []
    for i, shortest in enumerate(lengths):
        middle = lengths[i:][: middle_counts[i]]
        middle = middle[(rng.random(len(middle)) < sample_fraction) | (shortest == 0)]
        middle = middle[histogram[capacity - shortest - middle] > 0]
        rows.append(
            np.c_[capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.concatenate(rows)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the count of each pattern to the histogram using non-negative least squares.

    Residuals are measured in tokens, since leftover short pieces fit anywhere. The solver is
    accelerated projected gradient descent, with a safe step size for each pattern.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    slot_lengths = np.ascontiguousarray(patterns.T)

    def count_pieces(counts: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, counts, len(histogram)) for lengths in slot_lengths
        )

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        return (weights * residuals)[slot_lengths].sum(axis=0)

    step_sizes = 1 / compute_gradient(count_pieces(np.ones(len(patterns))))
    counts = lookahead = np.zeros(len(patterns))
    for step in range(_SOLVER_ITERATIONS):
        updated = np.maximum(
            lookahead
            - step_sizes * compute_gradient(count_pieces(lookahead) - histogram),
            0,
        )
        counts, lookahead = updated, updated + step / (step + 3) * (updated - counts)
    return counts


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, batching equal-length pieces and identical sequences."""
    capacity = len(histogram) - 1
    # Groups of identical sequences as (free space, pattern, count), least free space first.
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, pattern, count - n_filled))
            remaining -= n_filled * per_sequence
    return Counter({pattern: count for _, pattern, count in groups if pattern})


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Round counts to the nearest integer, capped by available pieces; return the plan and leftovers."""
    plan, remaining = Counter(), histogram.tolist()
    frac_parts, int_parts = np.modf(counts)
    for increments, priority in (
        (int_parts, int_parts),
        (frac_parts > 0.5, frac_parts),
    ):
        order = np.argsort(-priority, kind="stable")[: np.count_nonzero(increments)]
        for lengths, increment in zip(
            patterns[order].tolist(), increments[order].tolist()
        ):
            pattern = tuple(Counter(filter(None, lengths)).items())
            if count := min(
                int(increment),
                *(remaining[length] // n_pieces for length, n_pieces in pattern),
            ):
                plan[pattern] += count
                for length, n_pieces in pattern:
                    remaining[length] -= count * n_pieces
    return plan, np.array(remaining)
