"""Queries that backfill each streaming job from its source history, with a restart halfway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.queries._inputs import new_warehouse
from matchlake.schemas import RAW_TABLES, RAW_TEAMS, TableSchema
from matchlake.sources.tables import read_table
from matchlake.streaming.backfill import backfill
from matchlake.streaming.documents import CurrentStandings, Ingest
from matchlake.streaming.job import StreamJob
from matchlake.streaming.load_log import LoadMonitor, LoadRuns
from matchlake.streaming.matches import (
    LiveTotals,
    Scoreboard,
    MatchFeedFacts,
    StatusChanges,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents into all raw tables, and return the matches without the raw payload."""
    return _run_backfill(spark, data_dir, Ingest, *RAW_TABLES).drop("raw_payload")


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each season's latest published standings, ignoring stale late-arriving documents."""
    return _run_backfill(spark, data_dir, CurrentStandings)


def stream_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live scoreboard with the latest state of each match."""
    return _run_backfill(spark, data_dir, Scoreboard)


def stream_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live team totals per competition, retracting corrected or reopened results."""
    return _run_backfill(spark, data_dir, LiveTotals)


def stream_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each match feed record, enrich it with team details and append it exactly once."""
    return _run_backfill(spark, data_dir, MatchFeedFacts, RAW_TEAMS)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit kick-off, full-time and postponement events, correcting them for late-arriving records."""
    return _run_backfill(spark, data_dir, StatusChanges)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads, errors and records per endpoint in 15-minute windows."""
    return _run_backfill(spark, data_dir, LoadMonitor)


def stream_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loads and their retries into runs, and classify each as clean, recovered or failed."""
    return _run_backfill(spark, data_dir, LoadRuns)


def _run_backfill(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *stored: TableSchema
) -> DataFrame:
    history_df = read_table(spark, data_dir, job.source)
    return backfill(job(new_warehouse(spark, data_dir, *stored)), history_df)
