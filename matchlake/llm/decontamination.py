"""Detect and remove benchmark text in training documents to prevent evaluation data leakage.

The benchmark's word n-grams are broadcast as a hash set, and each task scans its own documents
against it, so the corpus is not shuffled. Words are runs of letters, digits and non-ASCII
characters, with A-Z lowercased, so punctuation and line breaks do not prevent a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    flatten,
    inline,
    sort_array,
    struct,
)

from matchlake.llm.columns import (
    add_fields,
    bind,
    join_lookup,
    apply_text_udf,
    row_digest,
    text_bytes,
    unique_column_name,
)
from matchlake.llm.spans import SPANS_SCHEMA, merge_spans, text_outside, total_length
from matchlake.llm.tasks.ngram_set import NgramSet
from matchlake.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast n-gram set. The set uses about eight times as much memory.
BLOCK_BYTES = 8 << 20

_HITS_SCHEMA = f"struct<n_words: bigint, word_spans: {SPANS_SCHEMA}, byte_spans: {SPANS_SCHEMA}, items: array<string>>"


def with_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark_df`` (``item_id``, ``text``).

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    Adds ``n_words``, ``n_hit`` (number of words covered by matching n-grams), ``hit_spans`` (their
    byte spans) and ``hit_items`` (distinct ids of the matched items, as sorted strings).

    Each broadcast covers at most ``block_bytes`` of benchmark text plus one item. A larger
    benchmark requires one scan per block and produces the same result.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Rows are evaluated independently, including duplicates. Items with a null id still match but
    are omitted from ``hit_items``.
    """
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_hits(docs, hits_col, benchmark_df, ngram_size, block_bytes)
    return add_fields(scanned_df, bind(col(hits_col), _build_report)).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents in which ``with_contamination`` finds a match; columns are unchanged."""
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_hits(docs, hits_col, benchmark_df, ngram_size, block_bytes)
    return scanned_df.filter(F.size(col(hits_col)["word_spans"]) == 0).drop(hits_col)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by ``with_contamination`` from ``text``, keeping all documents."""
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_hits(docs, hits_col, benchmark_df, ngram_size, block_bytes)
    return scanned_df.withColumn(
        "text", bind(col(hits_col)["byte_spans"], text_outside)
    ).drop(hits_col)


def _with_hits(
    docs: DataFrame,
    hits_col: str,
    benchmark_df: DataFrame,
    ngram_size: int,
    block_bytes: int,
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")

    def broadcast_ngrams(items: list[Row]) -> Broadcast:
        ids = pa.array([item.id for item in items], pa.string())
        texts = pa.array([item.text for item in items], pa.binary())
        ngrams = NgramSet.of(ids, texts, ngram_size)
        return docs.sparkSession.sparkContext.broadcast(tuple(ngrams))

    blocks = _iter_benchmark_blocks(benchmark_df, block_bytes)
    first_blocks = list(islice(blocks, 2))
    if len(first_blocks) == 1:
        return docs.withColumn(hits_col, _scan(broadcast_ngrams(first_blocks[0])))

    scan_dfs = []
    for ngrams_bc in map(broadcast_ngrams, chain(first_blocks, blocks)):
        scanned_df = docs.select(
            row_digest().alias("doc"), inline(array(_scan(ngrams_bc)))
        )
        # Keep every document in the first scan so that unmatched ones still get a word count.
        scan_dfs.append(
            materialize(
                scanned_df.filter("size(word_spans) > 0") if scan_dfs else scanned_df
            )
        )
        ngrams_bc.destroy()
    hits_df = reduce(DataFrame.union, scan_dfs).distinct()
    aggregated_df = hits_df.groupBy("doc").agg(
        F.max("n_words").alias("n_words"),
        *(
            flatten(collect_list(c)).alias(c)
            for c in ("word_spans", "byte_spans", "items")
        ),
    )
    hits = struct(
        "n_words",
        merge_spans(col("word_spans")).alias("word_spans"),
        merge_spans(col("byte_spans")).alias("byte_spans"),
        array_distinct("items").alias("items"),
    )
    return join_lookup(
        docs, row_digest(), aggregated_df.select("doc", hits.alias(hits_col)), "doc"
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in size-bounded blocks; an empty benchmark yields one empty block."""
    items_df = benchmark_df.select(col("item_id").cast("string"), text_bytes()).toDF(
        "id", "text"
    )
    block, size = [], 0
    for item in items_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + len(item.id or "")
    yield block


def _scan(ngrams_bc: Broadcast) -> Column:
    return apply_text_udf(
        lambda texts: NgramSet(*ngrams_bc.value).scan(texts), _HITS_SCHEMA
    )


def _build_report(hits: Column) -> Column:
    return struct(
        hits["n_words"].alias("n_words"),
        total_length(hits["word_spans"]).alias("n_hit"),
        hits["byte_spans"].alias("hit_spans"),
        sort_array(array_compact(hits["items"])).alias("hit_items"),
    )
