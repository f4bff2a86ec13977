"""Player rankings and career statistics from the published scorer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank

from matchlake.functions.expressions import named_exprs
from matchlake.plans.models import stage_scorers
from matchlake.schemas import SEASON_KEY

_PLAYER_SEASON_KEY = (*SEASON_KEY, "player_id")
_STAT_AGGS = {stat: f"sum({stat})" for stat in ("goals", "assists", "penalties")}


def top_scorers(
    raw_scorers: DataFrame, raw_teams: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return each season's top scorers, ranked by goals, then assists. Ties share a rank.

    A player's entries are summed; the name and team come from the entry with the most goals.
    """
    main_entry = "max_by(struct(player_name, team_id), struct(goals, ~scorer_id))"
    # Spark pushes the rank limit down to each task before shuffling by season.
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(
        desc("goals"), desc("assists")
    )
    return (
        _valid_scorers(raw_scorers)
        .groupBy(*_PLAYER_SEASON_KEY)
        .agg(*named_exprs(entry=main_entry, **_STAT_AGGS))
        .select("*", "entry.*", rank().over(rank_window).alias("scorer_rank"))
        .filter(col("scorer_rank") <= max_rank)
        .join(raw_teams.selectExpr("id AS team_id", "tla"), "team_id", "left")
        .select(
            *_PLAYER_SEASON_KEY,
            "player_name",
            "team_id",
            "tla",
            *_STAT_AGGS,
            "scorer_rank",
        )
    )


def player_careers(raw_scorers: DataFrame) -> DataFrame:
    """Aggregate each player's listed stats across seasons and teams, using the last loaded name."""
    scorers = _valid_scorers(raw_scorers)
    careers = (
        scorers.groupBy(*_PLAYER_SEASON_KEY)
        .agg(
            *named_exprs(
                latest="max(struct(scorer_id, player_name, player_nationality))",
                **_STAT_AGGS,
            )
        )
        .groupBy("player_id")
        .agg(
            *named_exprs(
                latest="max(latest)",
                seasons="count(*)",
                best_season_goals="max(goals)",
                **_STAT_AGGS,
            )
        )
    )
    team_counts = scorers.groupBy("player_id").agg(
        *named_exprs(teams="count(DISTINCT team_id)")
    )
    return careers.join(team_counts, "player_id").select(
        "player_id",
        "latest.player_name",
        "latest.player_nationality",
        "seasons",
        "teams",
        *_STAT_AGGS,
        "best_season_goals",
        *named_exprs(penalty_share="try_divide(penalties, goals)"),
    )


def _valid_scorers(raw_scorers: DataFrame) -> DataFrame:
    return stage_scorers(raw_scorers).dropna(subset=_PLAYER_SEASON_KEY)
