"""Tests for sampling training data."""

from pyspark.sql.functions import xxhash64

from matchlake.llm.corpus import sample_by_hash, sample_labelled_docs
from tests.llm.support import documents, make_df
from tests.support import values


def test_sample_by_hash_returns_rows_with_lowest_hashes(spark):
    df = spark.range(50_000)
    expected = values(df.orderBy(xxhash64("id")).limit(300))
    assert values(sample_by_hash(df, ["id"], 300), "id") == expected


def test_samples_only_documents_with_unambiguous_valid_label(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    sample_df = sample_labelled_docs(
        docs, make_df(spark, "labels", labels), "quality", max_rows=2
    )
    assert values(sample_df, "text", "label") == [(None, 0), ("a", 1)]
