"""An interpretable quality classifier built from lookup tables, each of which can be plotted.

Its features describe text structure rather than vocabulary, so one model works for all languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from matchlake.llm.columns import add_fields, apply_text_udf
from matchlake.llm.corpus import sample_labelled_docs
from matchlake.llm.statistics import collect_counts, with_statistics
from matchlake.llm.tasks.additive_model import AdditiveModel
from matchlake.llm.tasks.text_statistics import FEATURES, count, features

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityModel:
    """A generalised additive model with pairwise interactions."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Fit the lookup tables by cyclic boosting on the documents labelled 0 or 1.

        Only the counts for a uniform sample of ``max_rows`` texts are collected to the driver. With
        no labels every score is 0.5; with a single class, every score is close to that label.
        """
        sample = with_statistics(sample_labelled_docs(docs, labels, label, max_rows))
        counts = collect_counts(sample, "label")
        return cls(AdditiveModel.fit(features(counts), counts["label"]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality`` score from 0 to 1, computed only from the full ``text``.

        A null or empty text has all-zero features and is scored like any other. Values outside
        the training range fall into the outermost bins.
        """
        model = self.model
        quality = apply_text_udf(
            lambda texts: pa.array(model.probabilities(features(count(texts)))),
            "double",
        )
        return add_fields(docs, struct(quality.alias("quality")))

    def tables(
        self,
    ) -> dict[tuple[str, ...], tuple[tuple[np.ndarray, ...], np.ndarray]]:
        """Return the bin edges and per-bin log-odds contributions, keyed by feature or feature pair."""
        return {
            tuple(FEATURES[index] for index in term.features): (term.edges, term.table)
            for term in self.model.terms
        }
