"""Detect inconsistencies within and across raw tables that the declared checks do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.functions.football import (
    HAS_WINNER,
    IS_FINISHED,
    IS_LIVE,
    IS_TABLE_STAGE,
    IS_UPCOMING,
)
from matchlake.operators import sides
from matchlake.operators.joins import join_aggregate
from matchlake.schemas import SEASON_KEY, SEASON_TEAM_KEY

_CONSISTENCY_CHECKS = {
    "no_winner": f"{IS_FINISHED} AND NOT {HAS_WINNER}",
    "no_score": f"{IS_FINISHED} AND (home_score IS NULL OR away_score IS NULL)",
    "no_team": f"{IS_FINISHED} AND (home_team_id IS NULL OR away_team_id IS NULL)",
    "winner_against_score": f"""{IS_FINISHED} AND {HAS_WINNER} AND home_score != away_score
        AND winner != if(home_score > away_score, 'HOME_TEAM', 'AWAY_TEAM')""",
    "early_winner": f"NOT {IS_FINISHED} AND {HAS_WINNER}",
    "same_team": "home_team_id = away_team_id",
}

_FIXTURE_KEY = ("competition_code", "home_team_id", "away_team_id", "match_day")
_DEDUP_ORDER = f"struct({IS_FINISHED}, extracted_at, ~id)"


def match_problems(raw_matches: DataFrame) -> DataFrame:
    """Return one row per match and failed consistency check on status, score, winner or teams."""
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _CONSISTENCY_CHECKS.items()
    )
    return raw_matches.select(
        *named_exprs(match_id="id", problem=f"explode(array({checks_sql}))"),
        "competition_code",
    ).filter("problem IS NOT NULL")


def orphan_teams(
    raw_matches: DataFrame,
    raw_teams: DataFrame,
    raw_standings: DataFrame,
    raw_scorers: DataFrame,
) -> DataFrame:
    """Return referenced team ids missing from the team table, with their most frequent name."""
    count_sources = {
        "home_matches": "HOME",
        "away_matches": "AWAY",
        "standing_rows": "STANDING",
        "scorer_rows": "SCORER",
    }
    references = (
        sides.explode_match_sides(raw_matches)
        .selectExpr("team_id", "team_name", "home_away AS place")
        .union(raw_standings.selectExpr("team_id", "team_name", "'STANDING'"))
        .union(raw_scorers.selectExpr("team_id", "team_name", "'SCORER'"))
    )
    most_frequent = (
        "min(struct(-mentions, team_name)) FILTER (WHERE team_name IS NOT NULL)"
    )
    # Aggregate before excluding known teams. An anti-join would be pushed below the aggregation.
    return (
        references.filter("team_id IS NOT NULL")
        .union(raw_teams.selectExpr("id", "NULL", "'TEAM'"))
        .groupBy("team_id", "team_name")
        .agg(
            *named_exprs(mentions="count(*)", is_stored="bool_or(place = 'TEAM')"),
            *named_exprs(
                **{
                    name: f"count_if(place = '{source}')"
                    for name, source in count_sources.items()
                }
            ),
        )
        .groupBy("team_id")
        .agg(
            *named_exprs(**{name: f"sum({name})" for name in count_sources}),
            *named_exprs(
                likely_name=f"({most_frequent}).team_name",
                is_stored="bool_or(is_stored)",
            ),
        )
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def duplicate_fixtures(raw_matches: DataFrame) -> DataFrame:
    """Return matches with the same competition, teams and day, flagging the one to keep.

    Finished matches take priority, then the most recently loaded, then the smallest id.
    """
    matches = _with_match_day(raw_matches).dropna(subset=_FIXTURE_KEY)
    duplicate_keys = (
        matches.groupBy(*_FIXTURE_KEY)
        .agg(
            *named_exprs(copies="count(*)", kept_match_id=f"max_by(id, {_DEDUP_ORDER})")
        )
        .filter("copies > 1")
    )
    duplicates = join_aggregate(
        matches.select(*named_exprs(match_id="id"), *_FIXTURE_KEY),
        duplicate_keys,
        _FIXTURE_KEY,
    )
    return duplicates.select("*", *named_exprs(is_kept="match_id = kept_match_id"))


def deduplicate_fixtures(raw_matches: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate matches by the same rules as ``duplicate_fixtures`` and select ``columns``."""
    has_null_key = " OR ".join(f"{column} IS NULL" for column in _FIXTURE_KEY)
    return (
        _with_match_day(raw_matches)
        .groupBy(
            *_FIXTURE_KEY, *named_exprs(on_its_own=f"if({has_null_key}, id, NULL)")
        )
        .agg(*named_exprs(kept=f"max_by({struct_of(columns)}, {_DEDUP_ORDER})"))
        .select("kept.*")
    )


def overdue_fixtures(raw_matches: DataFrame) -> DataFrame:
    """Return upcoming or live matches whose season has finished matches on later days.

    Such a match was rescheduled or dropped upstream, or its result never arrived. Comparing with
    season progress instead of wall-clock time avoids false positives when loads are paused.
    """
    dated_matches = raw_matches.dropna(subset=[*SEASON_KEY, "utc_date"])
    season_progress = (
        dated_matches.filter(IS_FINISHED)
        .groupBy(*SEASON_KEY)
        .agg(*named_exprs(played_until="date(max(utc_date))"))
    )
    return (
        join_aggregate(
            dated_matches.filter(f"{IS_UPCOMING} OR {IS_LIVE}"),
            season_progress,
            SEASON_KEY,
        )
        .select(
            *named_exprs(match_id="id"),
            *SEASON_KEY,
            "status",
            *named_exprs(
                match_date="utc_date",
                days_overdue="datediff(played_until, date(utc_date))",
            ),
        )
        .filter("days_overdue > 0")
    )


def overall_standings(raw_standings: DataFrame, columns: list[str]) -> DataFrame:
    """Return each team's overall season ``entry``, which precedes its home and away entries."""
    return (
        raw_standings.dropna(subset=SEASON_TEAM_KEY)
        .groupBy(*SEASON_TEAM_KEY)
        .agg(*named_exprs(entry=f"min_by({struct_of(columns)}, id)"))
    )


def reconcile_standings(raw_matches: DataFrame, raw_standings: DataFrame) -> DataFrame:
    """Compare each team's published standings with totals from its league and group matches."""
    match_aggs = {
        "match_played": sides.PLAYED,
        "match_points": sides.POINTS,
        "match_goals_for": sides.GOALS_FOR,
        "match_goals_against": sides.GOALS_AGAINST,
    }
    standings_cols = {
        "listed_played": "played_games",
        "listed_points": "points",
        "listed_goals_for": "goals_for",
        "listed_goals_against": "goals_against",
    }
    match_totals = (
        sides.finished_sides(raw_matches.filter(IS_TABLE_STAGE))
        .dropna(subset=SEASON_TEAM_KEY)
        .groupBy(*SEASON_TEAM_KEY)
        .agg(*named_exprs(**match_aggs))
    )
    standings = overall_standings(
        raw_standings, [f"{c} AS {n}" for n, c in standings_cols.items()]
    )
    totals_equal = " AND ".join(
        f"{a} = entry.{b}" for a, b in zip(match_aggs, standings_cols)
    )
    status_expr = f"""CASE WHEN entry IS NULL THEN 'only_matches'
                       WHEN match_played IS NULL THEN 'only_standings'
                       WHEN {totals_equal} THEN 'equal' ELSE 'differs' END"""
    return match_totals.join(standings, list(SEASON_TEAM_KEY), "full").select(
        *SEASON_TEAM_KEY, *match_aggs, "entry.*", *named_exprs(verdict=status_expr)
    )


def reconcile_scorers(raw_scorers: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Compare the goals of each team's listed scorers with its goals in finished matches."""
    scorer_totals = (
        raw_scorers.dropna(subset=SEASON_TEAM_KEY)
        .groupBy(*SEASON_TEAM_KEY)
        .agg(
            *named_exprs(
                listed_players="count(DISTINCT player_id)",
                listed_goals="sum(coalesce(goals, 0))",
            )
        )
    )
    match_totals = (
        sides.finished_sides(raw_matches)
        .groupBy(*SEASON_TEAM_KEY)
        .agg(*named_exprs(match_goals=sides.GOALS_FOR))
    )
    return (
        scorer_totals.join(match_totals, list(SEASON_TEAM_KEY), "left")
        .fillna(0, ["match_goals"])
        .select(
            "*",
            *named_exprs(
                listed_share="try_divide(listed_goals, match_goals)",
                exceeds="listed_goals > match_goals",
            ),
        )
    )


def _with_match_day(raw_matches: DataFrame) -> DataFrame:
    return raw_matches.select("*", *named_exprs(match_day="date(utc_date)"))
