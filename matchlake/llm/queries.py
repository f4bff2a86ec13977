"""Queries that apply each corpus operator to a full table, given a session and a data directory.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Texts and token ids are reported as digests, so results are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from matchlake.functions.expressions import named_exprs
from matchlake.llm import quality_model, toxicity
from matchlake.llm.columns import text_bytes
from matchlake.llm.corpus import fold_id, read_table, read_texts
from matchlake.llm.decontamination import with_contamination
from matchlake.llm.licences import with_licences
from matchlake.llm.packing import split_documents, assign_to_sequences
from matchlake.llm.quality_rules import QualityRules
from matchlake.llm.repeated_spans import with_repeated_spans
from matchlake.llm.simhash import group_near_duplicates
from matchlake.llm.site_templates import with_main_text
from matchlake.llm.spans import bytes_outside, total_length
from matchlake.llm.statistics import with_statistics
from matchlake.llm.token_records import TokenRecords
from matchlake.llm.vocabulary import Vocabulary
from matchlake.sources.scratch import materialize, new_folder


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site template."""
    return with_main_text(read_texts(spark, sf_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        *named_exprs(n_chars="bigint(length(text))"),
        "n_template_blocks",
    )


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing the 400-byte substrings that occur more than once."""
    spans = col("repeated_spans")
    return with_repeated_spans(read_texts(spark, sf_dir)).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(bytes_outside(spans), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    pieces = split_documents(read_texts(spark, sf_dir), Vocabulary(end_id=0))
    return assign_to_sequences(pieces.drop("ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    docs = read_texts(spark, sf_dir)
    labels = read_table(spark, sf_dir, "labels")
    is_holdout = fold_id(5).eqNullSafe(0)
    scored = quality_model.QualityModel.fit(docs, labels.filter(~is_holdout)).score(
        docs
    )
    return _select_predictions(scored, is_holdout, "quality", quality_model.THRESHOLD)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams, and the items matched."""
    docs = read_texts(spark, sf_dir)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *named_exprs(
            n_items="bigint(size(hit_items))",
            items_sha256="sha2(array_join(hit_items, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of three folds from training."""
    scored = train_toxicity_model(spark, sf_dir).score(read_texts(spark, sf_dir))
    return _select_predictions(
        scored, _is_toxicity_holdout(), "toxicity", toxicity.THRESHOLD
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the forest."""
    docs = read_texts(spark, sf_dir).select("doc_id", "text")
    statistics = materialize(with_statistics(docs).drop("text"))
    rules = QualityRules.fit(statistics, read_table(spark, sf_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.judge(statistics).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_texts(spark, sf_dir)).select(
        "doc_id",
        *named_exprs(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarise each record."""
    records = TokenRecords(spark, new_folder(spark, "token-records"))
    records.write(read_table(spark, sf_dir, "documents"), Vocabulary(end_id=2))
    return records.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return with_licences(read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *named_exprs(
            base_labels="array_join(base_labels, ',')", labels="array_join(labels, ',')"
        ),
        "score",
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in ``sf_dir``, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.ToxicityModel.fit(read_table(spark, sf_dir, "documents"), labels)


def _is_toxicity_holdout() -> Column:
    return fold_id(3).eqNullSafe(1)


def _select_predictions(
    scored: DataFrame, is_holdout: Column, score_col: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
