"""A toxicity classifier that broadcasts its sparse weights to score a corpus in a single scan."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from matchlake.llm.columns import add_fields, apply_text_udf
from matchlake.llm.corpus import sample_labelled_docs
from matchlake.llm.tasks import ftrl

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 96 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over hashed unigrams, stems, bigrams and one-word-skip bigrams."""

    weights: pa.Table

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        training: ftrl.TrainingConfig = ftrl.TrainingConfig(),
    ) -> ToxicityModel:
        """Train with FTRL-Proximal on the documents that have a 0 or 1 label in ``labels``.

        Training is sequential, so it runs in a single task on a uniform sample of untruncated texts.
        The sample is capped at ``max_rows`` and stops once its total size reaches ``max_bytes``.
        Duplicate (text, label) pairs count once. With no labels every score is 0.5; with only one
        class, every score is close to that class's label.
        """
        sample_df = (
            sample_labelled_docs(docs, labels, label, max_rows)
            .groupBy("text", "label")
            .agg(F.min("draw").alias("draw"))
            .repartition(1)
            .sortWithinPartitions("draw")
        )
        train_partition = partial(ftrl.train, training, max_bytes)
        return cls(sample_df.mapInArrow(train_partition, ftrl.WEIGHTS_SCHEMA).toArrow())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score between 0 and 1, computed solely from the full ``text``.

        A null or empty text gets the same score as a text with no informative features.
        """
        return add_fields(
            docs, struct(self._toxicity(docs.sparkSession).alias("toxicity"))
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving duplicates and the schema."""
        return docs.filter(self._toxicity(docs.sparkSession) < threshold)

    def _toxicity(self, spark: SparkSession) -> Column:
        columns = [self.weights[name].to_numpy() for name in ("feature", "weight")]
        broadcast_weights = spark.sparkContext.broadcast(columns)
        return apply_text_udf(
            lambda texts: pa.array(
                ftrl.SparseModel(*broadcast_weights.value).probabilities(texts)
            ),
            "double",
        )
