"""Reject documents with anomalous rule statistics, without hand-tuning a threshold per rule.

Two base rules always apply. The other statistics are scored by an isolation forest, whose single
threshold is calibrated on labelled documents. This module operates on the narrow output of
``with_statistics``, so the texts are read only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, floor, struct

from matchlake.llm.columns import add_fields
from matchlake.llm.corpus import sample_by_hash, clean_labels
from matchlake.llm.statistics import collect_counts
from matchlake.llm.tasks.isolation_forest import IsolationForest
from matchlake.llm.tasks.text_statistics import (
    COUNT_COLUMNS,
    compute_ratios,
    compute_smoothed_ratios,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RULES = (
    "word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "punctuation_share",
    "top_word_share",
    "stutter_share",
)
# Fallback when labels cannot calibrate a threshold: about a third of the average path length.
DEFAULT_THRESHOLD = 0.8

_SCORE_STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest fitted on normal documents, their median ratios and a rejection threshold."""

    forest: IsolationForest
    typical: np.ndarray
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        n_trees: int = 100,
        rows_per_tree: int = 256,
    ) -> QualityRules:
        """Fit the forest and choose the threshold that minimises errors on all labelled rows.

        Each tree is trained on ``rows_per_tree`` documents labelled 1, sampled uniformly from the
        whole corpus; low-quality documents form clusters and would not look anomalous if included.
        If none is labelled 1, the trees sample from all documents. Unless both classes occur among
        the documents that pass the base rules, the threshold is ``DEFAULT_THRESHOLD``.
        """
        passed = statistics.select("doc_id", *COUNT_COLUMNS).filter(~fails_base_rules())
        labelled = passed.join(clean_labels(labels, label), "doc_id")
        counts = _sample_counts(labelled.filter("label = 1"), n_trees * rows_per_tree)
        if not len(counts["n_words"]):
            counts = _sample_counts(passed, n_trees * rows_per_tree)
        raw_ratios = compute_ratios(counts, RULES)
        medians = (
            np.median(raw_ratios, axis=0) if len(raw_ratios) else np.zeros(len(RULES))
        )
        forest = IsolationForest.fit(
            compute_smoothed_ratios(counts, RULES, medians), n_trees, rows_per_tree
        )
        return cls(
            forest,
            medians,
            _calibrate_threshold(labelled, cls(forest, medians)._score()),
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

        Null and empty texts fail the base rules. A score equal to the threshold is rejected, and
        identical texts get identical results.
        """
        scores = struct(
            fails_base_rules().alias("base_failed"), self._score().alias("anomaly")
        )
        is_kept = ~col("base_failed") & (col("anomaly") < self.threshold)
        return add_fields(statistics, scores).withColumn("kept", is_kept)

    def _score(self) -> Column:
        forest, medians = self.forest, self.typical

        def score_batch(batch: pa.Array) -> pa.Array:
            counts = {name: batch.field(name).to_numpy() for name in COUNT_COLUMNS}
            return pa.array(
                forest.scores(compute_smoothed_ratios(counts, RULES, medians))
            )

        return arrow_udf(score_batch, "double")(struct(*COUNT_COLUMNS))


def fails_base_rules() -> Column:
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _sample_counts(statistics: DataFrame, sample_size: int) -> dict[str, np.ndarray]:
    return collect_counts(
        sample_by_hash(statistics, ["doc_id", *COUNT_COLUMNS], sample_size)
    )


def _calibrate_threshold(labelled: DataFrame, score: Column) -> float:
    """Return the median of the thresholds that minimise errors, using a histogram of the scores."""
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    binned = labelled.select("label", floor(score * _SCORE_STEPS).alias("step"))
    for label, bin_index, count in binned.groupBy("label", "step").count().collect():
        histogram[label, bin_index] = count
    cum_negatives, cum_positives = histogram.cumsum(axis=1)
    if not (cum_negatives[-1] and cum_positives[-1]):
        return DEFAULT_THRESHOLD
    errors = cum_negatives + cum_positives[-1] - cum_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_STEPS
