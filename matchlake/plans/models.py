"""The seven models that dashboards read: four staging tables, team results and two marts."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from matchlake.functions.expressions import named_exprs, rounded_mean, sql_text
from matchlake.functions.football import IS_FINISHED, WINNER_NAME
from matchlake.operators import sides
from matchlake.schemas import (
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
    TableSchema,
)
from matchlake.session import run_concurrently
from matchlake.sources.folders import Folder
from matchlake.sources.warehouse import Warehouse

WORLD_CUP = "WC"


class ModelSpec(NamedTuple):
    layer: str
    id_column: str
    goals: str


MODELS = {
    "stg_matches": ModelSpec("staging", "match_id", "total_goals"),
    "stg_teams": ModelSpec("staging", "team_id", "0"),
    "stg_standings": ModelSpec("staging", "standing_id", "goals_for"),
    "stg_scorers": ModelSpec("staging", "scorer_id", "goals"),
    "team_match_results": ModelSpec("intermediate", "match_id", "goals_scored"),
    "match_facts": ModelSpec("marts", "match_id", "total_goals"),
    "cup_team_summary": ModelSpec("marts", "team_id", "goals_scored"),
}


class StagingSpec(NamedTuple):
    """Column transformations from a raw table to its staging model. The payload is always dropped."""

    raw: TableSchema
    renamed: Mapping[str, str]
    dropped: Collection[str] = ()
    zero_filled: Collection[str] = ()
    added: Sequence[str] = ()

    def expressions(self, columns: Iterable[str]) -> list[str]:
        """Return the SQL select expressions, with added columns before the trailing timestamp."""
        *data_exprs, timestamp_expr = (
            (f"coalesce({c}, 0)" if c in self.zero_filled else c)
            + f" AS {self.renamed.get(c, c)}"
            for c in columns
            if c not in ("raw_payload", *self.dropped)
        )
        return [*data_exprs, *self.added, timestamp_expr]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.expressions(df.columns))


STAGING = {
    "stg_matches": StagingSpec(
        RAW_MATCHES,
        {"id": "match_id", "utc_date": "match_date"},
        zero_filled=("home_score", "away_score"),
        added=(
            f"{IS_FINISHED} AS is_finished",
            f"{WINNER_NAME} AS winner_name",
            "try_add(coalesce(home_score, 0), coalesce(away_score, 0)) AS total_goals",
        ),
    ),
    "stg_teams": StagingSpec(
        RAW_TEAMS, {"id": "team_id", "name": "team_name"}, ("address", "website")
    ),
    "stg_standings": StagingSpec(RAW_STANDINGS, {"id": "standing_id"}),
    "stg_scorers": StagingSpec(
        RAW_SCORERS, {"id": "scorer_id"}, zero_filled=("goals", "assists", "penalties")
    ),
}


def stage_matches(matches: DataFrame) -> DataFrame:
    """Drop the payload, fill null scores with 0 and add derived outcome columns.

    An unplayed match shows as 0-0; ``is_finished`` distinguishes it from a goalless draw. Accepts
    stored matches or match feed records, and keeps the timestamp as the last column.
    """
    return STAGING["stg_matches"].apply(matches)


def stage_teams(raw_teams: DataFrame) -> DataFrame:
    """Select the team columns that dashboards display."""
    return STAGING["stg_teams"].apply(raw_teams)


def stage_standings(raw_standings: DataFrame) -> DataFrame:
    """Stage standings as published upstream, without recomputing them from matches."""
    return STAGING["stg_standings"].apply(raw_standings)


def stage_scorers(raw_scorers: DataFrame) -> DataFrame:
    """Stage scorers, filling null counts with 0."""
    return STAGING["stg_scorers"].apply(raw_scorers)


def team_match_results(stg_matches: DataFrame) -> DataFrame:
    """Return one row per team per finished match, with the team's result and points."""
    return sides.finished_sides(stg_matches).select(
        "match_id",
        "competition_code",
        "match_date",
        "stage",
        "group_name",
        "matchday",
        "team_id",
        "team_name",
        "opponent_id",
        "opponent_name",
        "goals_scored",
        "goals_conceded",
        "home_away",
        "result",
        "points_earned",
    )


def with_team_badges(stg_matches: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Add each team's abbreviation and crest, or nulls for a null or unmatched team id.

    The teams table grows with the data, so there is no broadcast hint. Spark broadcasts it while
    it is small, and otherwise shuffles, splitting partitions skewed by hot or null join keys.
    """
    for prefix in ("home_team", "away_team"):
        badges = stg_teams.selectExpr(
            f"team_id AS {prefix}_id",
            f"tla AS {prefix}_tla",
            f"crest_url AS {prefix}_crest",
        )
        stg_matches = stg_matches.join(badges, f"{prefix}_id", "left")
    return stg_matches


def match_facts(stg_matches: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Return one row per match of any status, keeping the team names from the match record."""
    return with_team_badges(stg_matches, stg_teams).select(
        "match_id",
        "competition_code",
        "competition_name",
        "season_id",
        "match_date",
        "stage",
        "group_name",
        "matchday",
        "status",
        "home_team_id",
        "home_team_name",
        "home_team_tla",
        "home_team_crest",
        "away_team_id",
        "away_team_name",
        "away_team_tla",
        "away_team_crest",
        "home_score",
        "away_score",
        "total_goals",
        "winner",
        "winner_name",
        "is_finished",
        "extracted_at",
    )


def team_summary(
    results: DataFrame, stg_teams: DataFrame, competition: str = WORLD_CUP
) -> DataFrame:
    """Aggregate team results across all seasons and stages of a competition, in league order.

    A team gets one row per spelling of its name; the ``unique`` check reports these duplicates.
    """
    agg_exprs = named_exprs(
        matches_played=sides.PLAYED,
        wins=sides.WINS,
        draws=sides.DRAWS,
        losses=sides.LOSSES,
        total_points=sides.POINTS,
        goals_scored=sides.GOALS_FOR,
        goals_conceded=sides.GOALS_AGAINST,
        goal_difference=sides.GOAL_DIFFERENCE,
        avg_goals_scored=rounded_mean("goals_scored"),
        avg_goals_conceded=rounded_mean("goals_conceded"),
        last_match_date="max(match_date)",
    )
    return sort_by_league_order(
        results.filter(col("competition_code") == competition)
        .groupBy("team_id", "team_name")
        .agg(*agg_exprs)
        .join(stg_teams.select("team_id", "tla", "crest_url"), "team_id", "left")
    )


def sort_by_league_order(summary: DataFrame) -> DataFrame:
    """Sort by points and goal difference descending; id and name break ties deterministically."""
    sort_cols = desc("total_points"), desc("goal_difference")
    return summary.orderBy(*sort_cols, "team_id", "team_name")


def build_models(
    raw_tables: Mapping[str, DataFrame], cup: str = WORLD_CUP
) -> dict[str, DataFrame]:
    """Build all seven models lazily from the four raw tables, keyed by name."""
    staged = {
        name: spec.apply(raw_tables[spec.raw.name]) for name, spec in STAGING.items()
    }
    results = team_match_results(staged["stg_matches"])
    return staged | {
        "team_match_results": results,
        "match_facts": match_facts(staged["stg_matches"], staged["stg_teams"]),
        "cup_team_summary": team_summary(results, staged["stg_teams"], cup),
    }


def publish_models(warehouse: Warehouse, cup: str = WORLD_CUP) -> dict[str, DataFrame]:
    """Refresh the models and publish them as views in the catalog database ``warehouse.database``.

    Staging models are views over the current snapshot of the raw tables and copy no data. The
    other three are materialized, two of them from ``match_facts`` so that the raw matches are read
    once. Each model is also registered as a temp view for unqualified queries in this session.
    """
    spark = warehouse.spark
    location = sql_text(f"{Folder(spark, warehouse.root).uri()}/catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{warehouse.database}` LOCATION {location}"
    )
    models = _build_staging_models(warehouse)

    def create_view(name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW `{warehouse.database}`.{name} AS {query}")

    def publish_staging(name: str) -> None:
        table = warehouse.raw(STAGING[name].raw)
        table.create()
        columns = ", ".join(STAGING[name].expressions(table.columns))
        create_view(name, f"SELECT {columns} FROM ({table.as_sql()})")

    def materialize_model(name: str, df: DataFrame) -> None:
        table = warehouse.table(name, df.schema)
        table.overwrite(df)
        create_view(name, table.as_sql())
        models[name] = table.read()

    def publish_derived() -> None:
        materialize_model(
            "match_facts", match_facts(models["stg_matches"], models["stg_teams"])
        )
        results = team_match_results(models["match_facts"])
        summary = team_summary(results, models["stg_teams"], cup)
        derived = {"team_match_results": results, "cup_team_summary": summary}
        run_concurrently(
            spark, (partial(materialize_model, *model) for model in derived.items())
        )

    run_concurrently(
        spark, [publish_derived, *(partial(publish_staging, name) for name in STAGING)]
    )
    return {name: _register_view(models[name], name) for name in MODELS}


def open_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the models as temp views in a session that lacks the publisher's catalog."""
    materialized = {
        name: warehouse.table(name).read() for name in MODELS if name not in STAGING
    }
    return {
        name: _register_view(df, name)
        for name, df in (_build_staging_models(warehouse) | materialized).items()
    }


def goals_by_competition(spark: SparkSession, database: str) -> DataFrame:
    """Count each model's rows and goals per competition, using the catalog as a dashboard would."""

    def aggregate_model(name: str) -> DataFrame:
        df = spark.table(f"`{database}`.{name}")
        code_expr = (
            "competition_code"
            if "competition_code" in df.columns
            else sql_text(WORLD_CUP)
        )
        return df.groupBy(
            *named_exprs(model=f"'{name}'", competition_code=code_expr)
        ).agg(
            *named_exprs(
                row_count="count(*)", goals=f"zeroifnull(sum({MODELS[name].goals}))"
            )
        )

    return reduce(DataFrame.unionByName, map(aggregate_model, MODELS))


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's layer, row count and column count."""
    descriptions = (
        df.agg(
            *named_exprs(
                model=f"'{name}'",
                layer=f"'{MODELS[name].layer}'",
                row_count="count(*)",
                column_count=str(len(df.columns)),
            )
        )
        for name, df in models.items()
    )
    return reduce(DataFrame.unionByName, descriptions)


def _build_staging_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        name: spec.apply(warehouse.raw(spec.raw).read())
        for name, spec in STAGING.items()
    }


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
