"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Document-level filters run first, so that the
expensive repeated-span search scans less data and does not match the document retained from each
near-duplicate cluster against its own duplicates.

All stages except the last preserve their input columns, and filtering depends only on ``doc_id``
and ``text``. Null text is treated as empty, duplicate rows are removed, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from matchlake.llm.columns import unique_column_name
from matchlake.llm.corpus import read_table, read_texts
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.packing import pack_documents
from matchlake.llm.queries import train_toxicity_model
from matchlake.llm.repeated_spans import cut_repeated_spans
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.vocabulary import Vocabulary
from matchlake.sources.scratch import materialize

# Fifty words of prose exceed this size, so repeated passages of that length or more are removed.
MIN_REPEAT_BYTES = 200


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir``; null text counts as empty."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster; texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans and fully repeated documents; update ``n_chars`` on shortened rows."""
    original_length_col = unique_column_name(docs, "length")
    deduped_df = cut_repeated_spans(
        docs.withColumn(original_length_col, length("text")), MIN_REPEAT_BYTES
    )
    new_length = when(length("text") < col(original_length_col), length("text"))
    return deduped_df.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        original_length_col
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a 10-gram with the ``sf_dir`` benchmark; null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(docs, Vocabulary(end_id=0))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_spans),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, materializing each result to shared storage."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
