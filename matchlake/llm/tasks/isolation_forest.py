"""An isolation forest (Liu et al., 2008) whose trees are stored as arrays in level order."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A leaf's ``path`` is its depth plus the expected number of further splits to isolate its rows.
_NODE_DTYPE = np.dtype(
    [("splits", bool), ("feature", int), ("cut", float), ("path", float)]
)


class IsolationTree(NamedTuple):
    """An array-backed tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    ``low`` and ``high`` are the per-feature minimum and maximum of the training rows.
    """

    nodes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        nodes = np.zeros((2 << (len(rows) - 1).bit_length()) - 1, _NODE_DTYPE)
        _split_node(nodes, 0, rows, rng)
        return cls(nodes, rows.min(axis=0), rows.max(axis=0))

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Return the expected number of random splits needed to isolate each row.

        A row outside the training range is isolated by the first split with the probability that
        a threshold drawn from the extended range falls in the gap. Without this correction, it
        could never score as more anomalous than the most extreme training row.
        """
        node_indices = np.zeros(len(rows), int)
        row_indices = np.arange(len(rows))
        while (node := self.nodes.take(node_indices))["splits"].any():
            child_indices = (
                2 * node_indices
                + 1
                + (rows[row_indices, node["feature"]] > node["cut"])
            )
            node_indices = np.where(node["splits"], child_indices, node_indices)
        is_non_constant = self.low < self.high
        extended_range = np.maximum(self.high, rows) - np.minimum(self.low, rows)
        prob_not_isolated = (
            (self.high - self.low)[is_non_constant] / extended_range[:, is_non_constant]
        ).min(axis=1, initial=1)
        return 1 + prob_not_isolated * (node["path"] - 1)


class IsolationForest(NamedTuple):
    trees: list[IsolationTree]
    usual_path: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, n_trees: int, max_samples: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree by randomly splitting its own subsample of up to ``max_samples`` rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(rows))
        samples = (
            rng.choice(rows, sample_size, replace=False)
            for _ in range(n_trees * (sample_size > 1))
        )
        return cls(
            [IsolationTree.grow(sample, rng) for sample in samples],
            _average_path_length(sample_size),
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where shorter paths score higher.

        The score is 0.5 for an average path length, or if the forest has no trees.
        """
        if not self.trees:
            return np.full(len(rows), 0.5)
        mean_path_length = sum(tree.path_lengths(rows) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / self.usual_path)


def _split_node(
    nodes: np.ndarray, index: int, rows: np.ndarray, rng: np.random.Generator
) -> None:
    can_split = 2 * index + 1 < len(nodes) and len(rows) > 1
    candidate_features = np.flatnonzero(np.ptp(rows, axis=0)) if can_split else []
    if not len(candidate_features):
        nodes["path"][index] = (
            (index + 1).bit_length() - 1 + _average_path_length(len(rows))
        )
        return
    feature = rng.choice(candidate_features)
    values = rows[:, feature]
    threshold = rng.uniform(values.min(), values.max())
    nodes[index] = True, feature, threshold, 0
    _split_node(nodes, 2 * index + 1, rows[values <= threshold], rng)
    _split_node(nodes, 2 * index + 2, rows[values > threshold], rng)


def _average_path_length(n_rows: int) -> float:
    """Return the mean leaf depth of a random binary tree built on ``n_rows`` rows."""
    return float(2 * np.sum(1 / np.arange(2, n_rows + 1)))
