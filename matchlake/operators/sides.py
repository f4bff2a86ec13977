"""Unpivot matches into one row per side (home and away team)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.functions.football import (
    HAS_WINNER,
    IS_FINISHED,
    points_expr,
    result_expr,
)

_AT_HOME = "home_away = 'HOME'"

# Aggregate expressions that compute a team's record from its side rows.
PLAYED = "count(*)"
WINS = "count_if(result = 'WIN')"
DRAWS = "count_if(result = 'DRAW')"
LOSSES = "count_if(result = 'LOSS')"
POINTS = "sum(points_earned)"
GOALS_FOR = "sum(goals_scored)"
GOALS_AGAINST = "sum(goals_conceded)"
GOAL_DIFFERENCE = f"{GOALS_FOR} - {GOALS_AGAINST}"


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into a HOME row and an AWAY row, keeping all match columns.

    Adds the side's team, opponent, goals (null as 0), result and points. The input is scanned
    once, and Spark prunes any columns that the caller does not use.
    """

    def team_expr(column: str) -> str:
        return f"if({_AT_HOME}, home_{column}, away_{column})"

    def opponent_expr(column: str) -> str:
        return f"if({_AT_HOME}, away_{column}, home_{column})"

    side_exprs = {
        "team_id": team_expr("team_id"),
        "opponent_id": opponent_expr("team_id"),
        "goals_scored": f"coalesce({team_expr('score')}, 0)",
        "goals_conceded": f"coalesce({opponent_expr('score')}, 0)",
        "result": result_expr(_AT_HOME),
        "points_earned": points_expr(_AT_HOME),
    }
    if "home_team_name" in matches.columns:
        side_exprs.update(
            team_name=team_expr("team_name"), opponent_name=opponent_expr("team_name")
        )
    exploded = matches.select(
        "*", *named_exprs(home_away="explode(array('HOME', 'AWAY'))")
    )
    return exploded.select("*", *named_exprs(**side_exprs))


def finished_sides(matches: DataFrame) -> DataFrame:
    """Return the side rows of finished matches."""
    return explode_match_sides(matches.filter(IS_FINISHED))


def rated_sides(matches: DataFrame) -> DataFrame:
    """Return the side rows used for ratings: finished matches with distinct teams and a known result."""
    return finished_sides(
        matches.filter(f"{HAS_WINNER} AND home_team_id != away_team_id")
    )
