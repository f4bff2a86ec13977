"""Queries that build, publish and run data quality checks on the seven models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.expressions import named_exprs
from matchlake.plans import merges, models, quality
from matchlake.queries._inputs import new_warehouse
from matchlake.schemas import (
    ENDPOINTS,
    MATCH_FEED,
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
    TEAM_FEED,
)
from matchlake.sources.tables import read_raw_tables, read_table

_MODEL_COUNTS_SCHEMA = "phase string, model string, competition_code string, row_count bigint, goals bigint"


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage matches with zero-filled scores, a finished flag, the winner's name and total goals."""
    return models.stage_matches(read_table(spark, data_dir, RAW_MATCHES))


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage teams with their display columns."""
    return models.stage_teams(read_table(spark, data_dir, RAW_TEAMS))


def stg_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage published standings without the raw payload."""
    return models.stage_standings(read_table(spark, data_dir, RAW_STANDINGS))


def stg_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage published scorers with zero-filled counts."""
    return models.stage_scorers(read_table(spark, data_dir, RAW_SCORERS))


def team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each finished match into one row per team, with its result and points."""
    return models.team_match_results(stg_matches(spark, data_dir))


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table, enriched with each side's abbreviation and crest."""
    return models.match_facts(stg_matches(spark, data_dir), stg_teams(spark, data_dir))


def cup_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's all-time World Cup results, sorted in league order."""
    return models.team_summary(
        team_match_results(spark, data_dir), stg_teams(spark, data_dir)
    )


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven models to the catalog and describe them."""
    warehouse = new_warehouse(spark, data_dir, *ENDPOINTS.values())
    return models.describe_models(models.publish_models(warehouse))


def catalog_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the models by catalog name from new sessions, before and after merging the feeds."""
    warehouse = new_warehouse(spark, data_dir, *ENDPOINTS.values())

    def publish_and_record_counts(phase: str) -> None:
        models.publish_models(warehouse)
        counts_df = models.goals_by_competition(spark.newSession(), warehouse.database)
        counts_table.append(counts_df.select(*named_exprs(phase=f"'{phase}'"), "*"))

    counts_table = warehouse.table("model_readings", _MODEL_COUNTS_SCHEMA)
    publish_and_record_counts("before")
    merges.upsert_matches(warehouse, read_table(spark, data_dir, MATCH_FEED))
    merges.upsert_teams(warehouse, read_table(spark, data_dir, TEAM_FEED))
    publish_and_record_counts("after")
    return counts_table.read()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures for each declared data quality check."""
    return quality.quality_report(_build_models(spark, data_dir))


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rows that fail a data quality check, so they can be repaired."""
    return quality.quality_failures(_build_models(spark, data_dir))


def _build_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return models.build_models(read_raw_tables(spark, data_dir, ENDPOINTS.values()))
