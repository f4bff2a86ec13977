"""Reconstruct the history overwritten by upserts from the match and team feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_from_unix_date, date_sub, lead

from matchlake.functions.expressions import last_by, named_exprs, struct_of
from matchlake.functions.football import IS_FINISHED, MATCH_GOALS, points_expr
from matchlake.operators.groups import estimate_max_group_size
from matchlake.operators.sequences import Lead, Lag, Sequences
from matchlake.schemas import FEED_ORDER, TRACKED_COLUMNS

_RESULT = ("home_score", "away_score", "winner")


def sequence_feed_records(
    feed: DataFrame, id_column: str, columns: Sequence[str]
) -> Sequences:
    """Deduplicate redelivered records and sequence each id's records in feed order."""
    records = feed.select(id_column, *FEED_ORDER, *columns).distinct()
    return Sequences.of(
        records, [id_column], FEED_ORDER, estimate_max_group_size(feed, [id_column])
    )


def match_versions(match_feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each match, with a feed record count per version."""
    return _build_versions(match_feed, "match_id", TRACKED_COLUMNS)


def team_name_versions(raw_teams: DataFrame, team_feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each team's name, starting from the stored name."""
    # The stored row has no fetch time, so it sorts first and its valid_from is null.
    stored_names = raw_teams.selectExpr("id AS team_id", "name")
    names = team_feed.unionByName(stored_names, allowMissingColumns=True)
    names = names.withColumnRenamed("name", "team_name")
    return _build_versions(names, "team_id", ["team_name"]).drop("sightings")


def result_corrections(match_feed: DataFrame) -> DataFrame:
    """Return upstream corrections to final results, with each side's change in points."""
    finished_records = match_feed.filter(IS_FINISHED)

    def points_change_expr(is_home: str) -> str:
        return f"{points_expr(is_home)} - {points_expr(is_home, 'before.winner')}"

    return (
        sequence_feed_records(
            finished_records, "match_id", ["competition_code", *_RESULT]
        )
        .measure(before=Lag(*_RESULT))
        .rows.filter(f"before != {struct_of(_RESULT)}")
        .select(
            "feed_id",
            "match_id",
            "competition_code",
            *named_exprs(
                corrected_at="fetched_at",
                **{f"old_{column}": f"before.{column}" for column in _RESULT},
                **{f"new_{column}": column for column in _RESULT},
                home_points_change=points_change_expr("true"),
                away_points_change=points_change_expr("false"),
            ),
        )
    )


def status_counts_by_day(match_feed: DataFrame) -> DataFrame:
    """Count matches by competition and status as of the end of each day.

    To avoid a row per match per day, each match emits +1 on the day it enters a state and -1 on
    the day it leaves. Running sums of these deltas give the totals. Partitions of both windows
    have at most one row per day, so their size is bounded by the date range.
    """
    group_cols = ["competition_code", "status"]
    next_day = lead("day").over(Window.partitionBy("match_id").orderBy("day"))
    deltas = (
        match_feed.groupBy("match_id", *named_exprs(day="date(fetched_at)"))
        .agg(
            *named_exprs(
                state=last_by([*group_cols, f"{MATCH_GOALS} AS goals"], FEED_ORDER)
            )
        )
        .withColumn("next_day", next_day)
        .selectExpr("state.*", "stack(2, day, 1, next_day, -1) AS (day, sign)")
        .filter("day IS NOT NULL")
        .groupBy(*group_cols, "day")
        .agg(*named_exprs(matches="sum(sign)", goals="sum(sign * goals)"))
    )
    day_window = Window.partitionBy(*group_cols).orderBy("day")
    last_day = match_feed.agg(*named_exprs(day="date(max(fetched_at))")).scalar()
    return (
        deltas.select(
            *group_cols,
            "day",
            coalesce(date_sub(lead("day").over(day_window), 1), last_day).alias(
                "until"
            ),
            F.sum("matches").over(day_window).alias("match_count"),
            F.sum("goals").over(day_window).alias("total_goals"),
        )
        .filter("match_count > 0")
        .select(
            *named_exprs(
                as_of_date="explode(sequence(unix_date(day), unix_date(until)))"
            ),
            *group_cols,
            "match_count",
            "total_goals",
        )
        .withColumn("as_of_date", date_from_unix_date("as_of_date"))
    )


def _build_versions(
    feed: DataFrame, id_column: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each id's consecutive records with equal ``tracked_cols`` into one version row."""
    valid_to = f"{last_by(['after'], FEED_ORDER)}.after.fetched_at"
    return (
        sequence_feed_records(feed, id_column, tracked_cols)
        .number_runs(tracked_cols, "run", after=Lead("fetched_at"))
        .rows.groupBy(id_column, *named_exprs(version_no="int(run)"), *tracked_cols)
        .agg(
            *named_exprs(
                valid_from=f"min({struct_of(FEED_ORDER)}).fetched_at",
                valid_to=valid_to,
                is_current=f"{valid_to} IS NULL",
                sightings="count(*)",
            )
        )
    )
