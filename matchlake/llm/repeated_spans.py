"""Remove every long passage that occurs more than once in a corpus, using suffix arrays.

1. Each minimum-length window gets a content-defined anchor. A window with a unique anchor cannot
   be a duplicate, so only the passages around the other windows are read again.
2. Those passages are partitioned into shards, with similar ones co-located. Each shard's suffix
   array and longest common prefixes identify the duplicates within it.
3. When an anchor occurs in several shards, each sends that slice of its suffix array to a single
   task, which merges the slices by binary search. This avoids an all-pairs comparison of shards.

Hashes are used only for partitioning; every duplicate is verified against the actual bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnull,
    struct,
)

from matchlake.functions.expressions import named_exprs
from matchlake.llm.columns import (
    join_lookup,
    row_digest,
    text_bytes,
    unique_column_name,
)
from matchlake.llm.spans import SPANS_SCHEMA, merge_spans, text_outside
from matchlake.llm.tasks import repeats, suffix_array
from matchlake.sources.scratch import Scratch, materialize

MIN_BYTES = 400


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is partitioned. They do not affect the result."""

    # Windows per document section, which bounds the size of a passage.
    section_windows: int = 1 << 16
    # Bytes per suffix array, excluding its last passage.
    shard_bytes: int = 1 << 18
    # Target occurrences per lane (salt bucket); frequent anchors are split across several lanes.
    lane_places: int = 500


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add ``repeated_spans``: the maximal spans of repeated UTF-8 bytes in ``text``.

    A byte is repeated if it is part of a ``min_bytes``-long substring that also starts at another
    position, in the same or another document, overlapping or not. All occurrences are marked,
    including the first.

    Null, empty and short texts have no spans. Duplicate rows count as repeats, and ``doc_id`` may
    be null or duplicated. Texts of any length are searched in full, in overlapping sections.
    """
    doc_spans = _find_repeated_spans(docs, min_bytes, sharding).withColumnRenamed(
        "spans", "repeated_spans"
    )
    spans = coalesce("repeated_spans", array().cast(SPANS_SCHEMA))
    return join_lookup(docs, row_digest(), doc_spans, "doc").withColumn(
        "repeated_spans", spans
    )


def cut_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``; other columns are unchanged.

    A character is kept if only some of its bytes are repeated. A document is dropped if removal
    leaves only whitespace, but documents that were already null or blank are kept.
    """
    spans_col = unique_column_name(docs, "spans")
    doc_spans = _find_repeated_spans(docs, min_bytes, sharding).withColumnRenamed(
        "spans", spans_col
    )
    cleaned = join_lookup(docs, row_digest(), doc_spans, "doc").withColumn(
        "text", text_outside(col(spans_col))
    )
    return cleaned.filter(isnull(spans_col) | col("text").rlike(r"\S")).drop(spans_col)


def _find_repeated_spans(
    docs: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the ``spans`` of each ``doc`` that has any, cleaning up intermediate scratch data."""
    max_width = suffix_array.MAX_BYTES - sharding.shard_bytes - sharding.section_windows
    if not 4 <= width <= max_width:
        raise ValueError(f"min_bytes must be between 4 and {max_width}")
    sections = _split_into_sections(docs, width, sharding)
    with Scratch(docs.sparkSession) as scratch:
        anchored = sections.mapInArrow(
            partial(repeats.anchor_runs, width), repeats.RUNS_SCHEMA
        )
        runs = scratch.materialize(anchored)
        anchor_counts = runs.groupBy("anchor").agg(F.sum("places").alias("total"))
        candidate_runs = runs.join(
            scratch.materialize(anchor_counts.filter("total > 1")), "anchor"
        )
        passages = scratch.materialize(
            _passages_by_section(candidate_runs, width, sharding)
        )
        segments = scratch.materialize(
            _search_shards(sections, passages, width, sharding)
        )
        repeated = segments.filter("route IS NULL").union(
            _merge_shard_results(segments, width)
        )
        spans = merge_spans(col("spans")).alias("spans")
        return materialize(
            repeated.groupBy("doc")
            .agg(collect_set(struct("start", "end")).alias("spans"))
            .select("doc", spans)
        )


def _split_into_sections(
    docs: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Return overlapping sections (``doc``, ``start``, ``bytes``), with each window in exactly one."""
    stride = sharding.section_windows
    return (
        docs.select(row_digest().alias("doc"), text_bytes().alias("bytes"))
        .filter(f"length(bytes) >= {width}")
        .selectExpr(
            "*", f"explode(sequence(0, length(bytes) - {width}, {stride})) AS start"
        )
        .select(
            "doc",
            "start",
            *named_exprs(bytes=f"substring(bytes, start + 1, {stride + width - 1})"),
        )
    )


def _passages_by_section(
    candidate_runs: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Merge adjacent runs with non-unique anchors into the ``passages`` of each section.

    A passage's partition key, ``home``, is its minimum anchor, which similar passages tend to share.
    """
    section_window = Window.partitionBy("doc", "section").orderBy("start")
    passage = f"""struct(
        min(start) AS start, int(sum(windows)) + {width - 1} AS size,
        min(anchor) AS home, min_by(total, anchor) AS home_places,
        sort_array(collect_list(struct(start, windows, anchor, places, total))) AS runs)"""
    return (
        candidate_runs.distinct()
        .withColumn("section", expr(f"start - start % {sharding.section_windows}"))
        # Gaps and islands: the running count of skipped windows is constant across adjacent runs.
        .withColumn(
            "skipped", expr("start + windows") - F.sum("windows").over(section_window)
        )
        .groupBy("doc", "section", "skipped")
        .agg(*named_exprs(passage=passage))
        .groupBy("doc", "section")
        .agg(collect_list("passage").alias("passages"))
    )


def _search_shards(
    sections: DataFrame, passages: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Shard the passage bytes by ``home``, salting hot keys with ``lane``, and index each shard."""
    passage_cols = named_exprs(
        bytes="substring(bytes, start - section + 1, size)",
        lane=f"pmod(xxhash64(doc, start), ceil(home_places / {sharding.lane_places}))",
    )
    index_partition = partial(
        repeats.index_shards, width, sharding.shard_bytes, sharding.lane_places
    )
    return (
        sections.withColumnRenamed("start", "section")
        .join(passages, ["doc", "section"])
        .select("doc", "section", "bytes", inline("passages"))
        .select("doc", "start", "runs", "home", *passage_cols)
        .repartition("home", "lane")
        .sortWithinPartitions("home", "lane", "doc", "start")
        .mapInArrow(index_partition, repeats.SEGMENTS_SCHEMA)
    )


def _merge_shard_results(segments: DataFrame, width: int) -> DataFrame:
    return (
        segments.filter("route IS NOT NULL")
        .repartition("route")
        .sortWithinPartitions("route", "shard", "doc", "start")
        .mapInArrow(partial(repeats.merge_routes, width), repeats.SEGMENTS_SCHEMA)
    )
