"""Read the input tables for corpus queries and sample training data from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from matchlake.sources.folders import Folder

_SMALL_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioning across all cores if small with few files."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) * 2 > num_cores:
        return df
    size_bytes = Folder(spark, data_dir).size_of(f"{name}.parquet")
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def fold_id(num_folds: int) -> Column:
    """Assign each ``doc_id`` a fold that is stable across runs and engines; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def clean_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, invalid and conflicting labels."""
    return (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_by_hash(df: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Deterministically sample the ``size`` rows with the lowest ``draw``, a hash of ``key_cols``.

    Hashes well above the expected cutoff are filtered out first. Otherwise every partition would
    send its own lowest ``size`` rows to the single task that selects the sample.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    hashed_df = df.withColumn("draw", xxhash64(*key_cols))
    return (
        hashed_df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(size)
    )


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``draw``, ``label`` and ``text``.

    Only the sampled ids are broadcast and only their texts are shuffled. Duplicate ids yield a
    single text.
    """
    matched_labels_df = clean_labels(labels_df, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_df = sample_by_hash(matched_labels_df, ["doc_id"], max_rows)
    return (
        docs.select("doc_id", col("text").cast("string").alias("text"))
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
