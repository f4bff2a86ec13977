"""Approximate distinct counts and quantiles from mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from matchlake.functions.expressions import first_by, named_exprs
from matchlake.functions.football import IS_FINISHED
from matchlake.schemas import FEED_ORDER

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
# Pre-merge per-task sketches in this many salt buckets, so no single task receives them all.
_NUM_SALTS = 512
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_coverage(match_feed: DataFrame) -> DataFrame:
    """Summarize each day of the feed as a row count and HLL sketches of match and team ids."""
    partial_aggs = named_exprs(
        row_count="count(*)",
        matches=_hll_sketch_expr("match_id"),
        teams=f"hll_union({_hll_sketch_expr('home_team_id')}, {_hll_sketch_expr('away_team_id')})",
    )
    final_aggs = named_exprs(
        row_count="sum(row_count)",
        matches="hll_union_agg(matches)",
        teams="hll_union_agg(teams)",
    )
    salted_groups = _with_salt(match_feed).groupBy(
        "_lane", *named_exprs(day="date(fetched_at)")
    )
    return salted_groups.agg(*partial_aggs).groupBy("day").agg(*final_aggs)


def coverage_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct matches and teams per day, per week and overall from daily summaries."""
    periods = "stack(3, 'day', day, 'week', day - weekday(day), 'total', NULL) AS (level, start)"
    return (
        summaries.selectExpr("*", periods)
        .groupBy("level", "start")
        .agg(
            *named_exprs(
                period_start="coalesce(start, min(day))",
                row_count="sum(row_count)",
                distinct_matches="hll_sketch_estimate(hll_union_agg(matches))",
                distinct_teams="hll_sketch_estimate(hll_union_agg(teams))",
            )
        )
        .drop("start")
    )


def result_delays(match_feed: DataFrame) -> DataFrame:
    """Summarize, per competition, the minutes from kick-off to the first fetched final result."""
    first_final = first_by(["competition_code", "utc_date", "fetched_at"], FEED_ORDER)
    minutes = "double(CAST(seen.fetched_at - seen.utc_date AS decimal(20, 6))) / 60"
    quantiles = (
        f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        match_feed.filter(IS_FINISHED)
        .groupBy("match_id")
        .agg(*named_exprs(seen=first_final))
        .filter("seen.utc_date IS NOT NULL")
        .select("seen.competition_code", *named_exprs(minutes=minutes))
        .groupBy("competition_code")
        .agg(
            *named_exprs(
                match_count="count(*)",
                p50_minutes=f"{quantiles}[0]",
                p90_minutes=f"{quantiles}[1]",
                p99_minutes=f"{quantiles}[2]",
                max_minutes="max(minutes)",
            )
        )
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and approximate distinct counts in one scan per table."""

    def column_stats_expr(column: str) -> str:
        # Hash values so one sketch type covers all data types and empty strings, which HLL skips.
        sketch = _hll_sketch_expr(f"nvl2(`{column}`, xxhash64(`{column}`), NULL)")
        return f"struct('{column}' AS column_name, count(`{column}`) AS filled, {sketch} AS sketch)"

    def compute_partial_stats(name: str, df: DataFrame) -> DataFrame:
        partial_aggs = named_exprs(
            row_count="count(*)",
            cells=f"array({', '.join(map(column_stats_expr, df.columns))})",
        )
        partial_stats = _with_salt(df).groupBy("_lane").agg(*partial_aggs).drop("_lane")
        # Add a global aggregate over zero rows so that an empty table still appears in the result.
        partial_stats = partial_stats.union(df.limit(0).agg(*partial_aggs))
        return partial_stats.selectExpr(
            f"'{name}' AS table_name", "row_count", "inline(cells)"
        )

    final_aggs = named_exprs(
        row_count="sum(row_count)",
        null_count="sum(row_count - filled)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    partial_stats = reduce(
        DataFrame.unionByName,
        (compute_partial_stats(name, df) for name, df in tables.items()),
    )
    return partial_stats.groupBy("table_name", "column_name").agg(*final_aggs)


def _with_salt(df: DataFrame) -> DataFrame:
    return df.select("*", *named_exprs(_lane=f"spark_partition_id() % {_NUM_SALTS}"))


def _hll_sketch_expr(value: str) -> str:
    return f"hll_sketch_agg({value}, {_SKETCH_BITS})"
