"""Standings, statistics, ratings and forecasts computed from the stored matches and scorers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import (
    colley,
    elo,
    goal_forecasts,
    league_tables,
    networks,
    outcome_forecasts,
    players,
    qualification,
    season_chances,
    team_profiles,
    teams,
)
from matchlake.schemas import (
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
    SEASON_PLACES,
)
from matchlake.sources.scratch import new_folder
from matchlake.sources.tables import read_table

# Train/test split dates: models are trained on earlier data and evaluated on later data.
MATCH_FORECAST_CUT_OFF = datetime(2026, 1, 1)
SEASON_FORECAST_CUT_OFF = datetime(2025, 4, 1)


def season_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked standings for each competition and season."""
    teams_df = read_table(spark, data_dir, RAW_TEAMS)
    return league_tables.season_tables(_matches(spark, data_dir), teams_df)


def table_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's cumulative standings after every matchday."""
    return league_tables.tables_by_matchday(_matches(spark, data_dir))


def group_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cup group standings, breaking ties by head-to-head results."""
    return league_tables.group_tables(_matches(spark, data_dir))


def qualification_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which teams have already qualified, been eliminated or been relegated."""
    return qualification.qualification_status(*_table_inputs(spark, data_dir))


def season_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing first, qualifying and being relegated."""
    return season_chances.season_chances(*_table_inputs(spark, data_dir))


def competition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, goals and outcomes by stage, with subtotals and a grand total."""
    return league_tables.competition_rollup(_matches(spark, data_dir))


def home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home and away results per competition."""
    return teams.home_away_split(_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time head-to-head results for each pair of teams that have met."""
    return teams.head_to_head(_matches(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling five-match form after every finished match."""
    return teams.team_form(_matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return teams.team_streaks(_matches(spark, data_dir))


def fixture_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upcoming fixtures with each side's last match, rest days and prior meetings."""
    return teams.fixture_previews(_matches(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five scorers for each competition and season."""
    teams_df = read_table(spark, data_dir, RAW_TEAMS)
    return players.top_scorers(read_table(spark, data_dir, RAW_SCORERS), teams_df)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's goals in the scorer lists across seasons, competitions and teams."""
    return players.player_careers(read_table(spark, data_dir, RAW_SCORERS))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings for all teams, with monthly updates."""
    return elo.elo_ratings(_matches(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season Colley ratings, which adjust for strength of schedule."""
    return colley.colley_ratings(_matches(spark, data_dir))


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams linked by finished matches.

    Ratings are only comparable within a component.
    """
    teams_df = read_table(spark, data_dir, RAW_TEAMS)
    return networks.team_components(_matches(spark, data_dir), teams_df)


def knockout_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct cup brackets by following the winner of each knockout match."""
    return networks.knockout_brackets(_matches(spark, data_dir))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches after the cut-off."""
    return outcome_forecasts.forecast_outcomes(
        _matches(spark, data_dir),
        MATCH_FORECAST_CUT_OFF,
        new_folder(spark, "outcome-model"),
    )


def goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each side's goals in matches after the cut-off, using fitted team strengths."""
    return goal_forecasts.forecast_goals(
        _matches(spark, data_dir), MATCH_FORECAST_CUT_OFF
    )


def season_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's rest-of-season points for seasons in progress at the cut-off."""
    matches_df = _matches(spark, data_dir)
    return outcome_forecasts.forecast_season_points(matches_df, SEASON_FORECAST_CUT_OFF)


def team_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four profiles by goals scored, goals conceded and draw rate."""
    return team_profiles.team_clusters(_matches(spark, data_dir))


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_MATCHES)


def _table_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    schemas = RAW_MATCHES, RAW_STANDINGS, SEASON_PLACES
    return [read_table(spark, data_dir, schema) for schema in schemas]
