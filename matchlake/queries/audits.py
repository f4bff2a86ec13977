"""Audits of the raw tables, feed history and load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import estimates, history, integrity, monitoring, payloads
from matchlake.queries._inputs import new_warehouse
from matchlake.schemas import (
    ENDPOINTS,
    EXTRACTION_LOG,
    MATCH_FEED,
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
    TEAM_FEED,
)
from matchlake.sources.tables import read_raw_tables, read_table, ensure_parallelism


def match_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each match with its validity interval (SCD Type 2)."""
    return history.match_versions(read_table(spark, data_dir, MATCH_FEED))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's name history with validity intervals (SCD Type 2)."""
    teams_df = read_table(spark, data_dir, RAW_TEAMS)
    feed_df = read_table(spark, data_dir, TEAM_FEED)
    return history.team_name_versions(teams_df, feed_df)


def status_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by status as of the end of each past day."""
    return history.status_counts_by_day(read_table(spark, data_dir, MATCH_FEED))


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find final results that were later corrected, with the resulting change in points."""
    return history.result_corrections(read_table(spark, data_dir, MATCH_FEED))


def payload_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half-time scores, attendance and referees from payloads, and return the new columns."""
    df = payloads.with_backfilled_columns(
        ensure_parallelism(read_table(spark, data_dir, RAW_MATCHES), "id")
    )
    table = new_warehouse(spark, data_dir).table("widened_matches", df.schema)
    table.overwrite(df)
    return table.read().selectExpr("id AS match_id", *payloads.BACKFILLED_COLUMNS)


def frozen_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frozen (insert-only) match columns that differ from the latest payload."""
    return payloads.frozen_column_drift(
        ensure_parallelism(read_table(spark, data_dir, RAW_MATCHES), "id")
    )


def repair_frozen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update insert-only kick-off and team columns from the payloads, and return the repairs."""
    return payloads.repair_frozen_columns(new_warehouse(spark, data_dir, RAW_MATCHES))


def overdue_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches still marked upcoming or live although their season has progressed past them."""
    return integrity.overdue_fixtures(read_table(spark, data_dir, RAW_MATCHES))


def orphan_team_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team ids referenced by matches, standings or scorers but missing from the team table."""
    return integrity.orphan_teams(
        **read_raw_tables(spark, data_dir, ENDPOINTS.values())
    )


def result_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with inconsistent status, score, winner or team values."""
    return integrity.match_problems(read_table(spark, data_dir, RAW_MATCHES))


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures stored under multiple match ids, with the canonical id for each."""
    return integrity.duplicate_fixtures(read_table(spark, data_dir, RAW_MATCHES))


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published standings with totals computed from the stored matches."""
    raw_dfs = read_raw_tables(spark, data_dir, [RAW_MATCHES, RAW_STANDINGS])
    return integrity.reconcile_standings(**raw_dfs)


def scorer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the goals of each team's listed scorers with its goals in finished matches."""
    raw_dfs = read_raw_tables(spark, data_dir, [RAW_SCORERS, RAW_MATCHES])
    return integrity.reconcile_scorers(**raw_dfs)


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load reliability and data freshness for each competition and endpoint."""
    return monitoring.load_health(read_table(spark, data_dir, EXTRACTION_LOG))


def missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no successful load."""
    return monitoring.missing_loads(read_table(spark, data_dir, EXTRACTION_LOG))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads whose record count is an outlier against the recent baseline."""
    return monitoring.volume_anomalies(read_table(spark, data_dir, EXTRACTION_LOG))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct matches and teams per day, per week and overall from stored sketches."""
    sketches_df = estimates.daily_coverage(read_table(spark, data_dir, MATCH_FEED))
    table = new_warehouse(spark, data_dir).table("daily_coverage", sketches_df.schema)
    table.append(sketches_df)
    return estimates.coverage_by_period(table.read())


def approx_result_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from kick-off to final result, per competition."""
    return estimates.result_delays(read_table(spark, data_dir, MATCH_FEED))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for all raw columns except payloads."""
    raw_dfs = read_raw_tables(spark, data_dir, ENDPOINTS.values())
    dfs_to_profile = {name: df.drop("raw_payload") for name, df in raw_dfs.items()}
    return estimates.column_profile(dfs_to_profile)
