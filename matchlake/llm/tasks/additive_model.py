"""A generalised additive model with pairwise interactions, stored as lookup tables.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from __future__ import annotations

from itertools import combinations, product
from typing import NamedTuple

import numpy as np

# L2 regularisation added to a leaf's Hessian, so that a few rows cannot cause a large update.
_DAMPING = 1.0
_TREE_DEPTH = 2


class AdditiveTerm(NamedTuple):
    """A lookup table of log-odds contributions, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            edges.searchsorted(rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[AdditiveTerm]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_rounds: int = 100,
        learning_rate: float = 0.05,
        n_pairs: int = 8,
        n_bins: int = 64,
        n_pair_bins: int = 12,
    ) -> AdditiveModel:
        """Boost one main effect per feature, then the ``n_pairs`` highest-gain interactions."""
        n_positives = labels.sum()
        intercept = float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
        if not 0 < n_positives < len(labels):
            return cls(intercept, [])
        booster = _Booster(rows, labels, intercept)
        features = range(rows.shape[1])
        main_effects = [
            _init_term((feature,), [_compute_bin_edges(rows[:, feature], n_bins)])
            for feature in features
        ]
        booster.cycle(main_effects, n_rounds, learning_rate)

        coarse_edges = [_compute_bin_edges(column, n_pair_bins) for column in rows.T]
        interactions = [
            _init_term(pair, [coarse_edges[f] for f in pair])
            for pair in combinations(features, 2)
        ]
        interactions = sorted(interactions, key=booster.gain, reverse=True)[:n_pairs]
        booster.cycle(interactions, n_rounds, learning_rate)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        contributions = (term.table.take(term.cells(rows)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(rows), self.intercept)))


class _Booster:
    """Newton boosting of the logistic loss, with trees fitted on each term's histograms."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, intercept: float) -> None:
        self._rows, self._labels = rows, labels
        self._log_odds = np.full(len(labels), intercept)

    def cycle(
        self, terms: list[AdditiveTerm], n_rounds: int, learning_rate: float
    ) -> None:
        """Fit shallow trees to the terms round-robin, so that term order has little effect."""
        cells = [term.cells(self._rows) for term in terms]
        for _, (term, term_cells) in product(range(n_rounds), zip(terms, cells)):
            depth = _TREE_DEPTH // len(term.features)
            update = learning_rate * _fit_tree(
                self._histograms(term, term_cells), depth
            )
            term.table[...] += update
            self._log_odds += update.take(term_cells)

    def gain(self, term: AdditiveTerm) -> float:
        return _find_best_split(self._histograms(term, term.cells(self._rows)))[0]

    def _histograms(self, term: AdditiveTerm, cells: np.ndarray) -> np.ndarray:
        """Sum the loss's negative gradient and Hessian per cell, stacked along the last axis."""
        predicted = _sigmoid(self._log_odds)
        derivatives = (self._labels - predicted, predicted * (1 - predicted))
        sums = [np.bincount(cells, values, term.table.size) for values in derivatives]
        return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree that splits each axis once per level, and return each cell's leaf value."""
    neg_gradient, hessian = histograms.reshape(-1, 2).sum(axis=0)
    values = np.full(histograms.shape[:-1], neg_gradient / (hessian + _DAMPING))
    if depth and values.size:
        gain, split_bins = _find_best_split(histograms)
        if gain > 0:
            for region in product(
                *((slice(i + 1), slice(i + 1, None)) for i in split_bins)
            ):
                values[region] = _fit_tree(histograms[region], depth - 1)
    return values


def _find_best_split(histograms: np.ndarray) -> tuple[float, tuple[int, ...]]:
    """Return the gain of the best split and, for each axis, the last bin before the split."""
    region_sums = [histograms]
    for axis in range(histograms.ndim - 1):
        left_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    scores = sum(sums[..., 0] ** 2 / (sums[..., 1] + _DAMPING) for sums in region_sums)
    # Splits within a run of empty bins tie; pick the middle one to maximise the margin.
    ties = np.flatnonzero(scores == scores.max())
    return scores.max() - scores.flat[-1], np.unravel_index(
        ties[len(ties) // 2], scores.shape
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile edges (to resolve dense regions) and uniform edges (to split sparse ones)."""
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> AdditiveTerm:
    return AdditiveTerm(
        features, tuple(edges), np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
