"""Detect near-duplicate documents with SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints are within a given Hamming distance if and only if their balls of half that radius
intersect. Each distinct fingerprint is exploded into the variants in its ball, and a single shuffle
groups the fingerprints that share a variant. There are no hot keys: the number of fingerprints per
variant is bounded by the size of a ball.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, first, isnull, lit, split, struct

from matchlake.functions.expressions import named_exprs
from matchlake.llm.columns import (
    columns_except,
    apply_text_udf,
    row_digest,
    unique_column_name,
)
from matchlake.llm.tasks.fingerprints import simhash
from matchlake.operators.graphs import connected_components
from matchlake.operators.joins import join_null_safe
from matchlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def compute_fingerprint(shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a ``bigint``.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency. A
    text with too few words forms a single shingle; a null text or one with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(lambda texts: simhash(texts, shingle_words, seed), "bigint")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``fingerprint``, ``near``) between distinct values of ``fingerprint``.

    Each edge spans at most ``max_distance`` bits, and any two fingerprints within that distance are
    connected. Fingerprints that share a variant link to the one nearest to it rather than pairwise.
    """
    radius = (max_distance + 1) // 2
    bit_flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    masks = ",".join(
        str(_to_signed_int64(sum(1 << bit for bit in bits))) for bits in bit_flips
    )
    mask = explode(split(lit(masks), ",").cast("array<bigint>")).alias("mask")
    # Repartition first: the input has too few splits for the number of rows after the explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        fingerprints.repartition(n_partitions, "fingerprint")
        .select("fingerprint", mask)
        .select("fingerprint", *named_exprs(variant="fingerprint ^ mask"))
    )
    distance_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(fingerprint ^ variant)"), "fingerprint"
    )
    return (
        variants.select(
            "fingerprint", first("fingerprint").over(distance_window).alias("near")
        )
        .filter(f"bit_count(fingerprint ^ near) BETWEEN 1 AND {max_distance}")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable through edges of at most ``max_distance``
    bits. Null and empty texts have fingerprint zero and are grouped like any other. Duplicate rows
    are preserved. ``component_id`` is null only if every ``doc_id`` in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", compute_fingerprint(shingle_words).alias("fingerprint"))
    )
    members = materialize(_cluster_fingerprints(fingerprints, "doc_id", max_distance))
    component_ids = members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    assignments = join_null_safe(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_null_safe(fingerprints, assignments, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last. Exactly one row per group remains,
    even if ids or entire rows are duplicated.
    """
    sort_key = struct(isnull("doc_id"), "doc_id", row_digest().alias("doc"))
    fingerprints = docs.select(
        sort_key.alias("rank"), compute_fingerprint(shingle_words).alias("fingerprint")
    )
    members = _cluster_fingerprints(fingerprints, "rank", max_distance)
    key = unique_column_name(docs, "doc")
    canonical_keys = (
        members.groupBy("component").agg(F.min("first")["doc"].alias(key)).select(key)
    )
    deduped = (
        docs.withColumn(key, row_digest())
        .dropDuplicates([key])
        .join(canonical_keys, key, "left_semi")
    )
    return deduped.select(*columns_except(docs, []))


def _cluster_fingerprints(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``order_col`` (``first``) and ``component``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
    )
    edges = materialize(find_near_duplicate_edges(distinct, max_distance))
    components = connected_components(edges, "fingerprint", "near")
    return distinct.join(components, expr("fingerprint = node"), "left").select(
        "fingerprint",
        "first",
        *named_exprs(component="coalesce(smallest, fingerprint)"),
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
