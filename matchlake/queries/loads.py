"""Raw layer setup, loads and daily jobs."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake.functions.expressions import named_exprs, sql_timestamp
from matchlake.operators.batches import split_by_range
from matchlake.plans import merges, primary_keys, setup, totals
from matchlake.plans.daily import DailyJobs, utc_now
from matchlake.plans.load import Loader, LoadStopped
from matchlake.plans.models import sort_by_league_order, publish_models
from matchlake.plans.retention import retain_needed_files
from matchlake.queries._inputs import new_landing_zone, new_warehouse, read_responses
from matchlake.schemas import (
    API_SNAPSHOTS,
    ENDPOINTS,
    EXTRACTION_LOG,
    MATCH_FEED,
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TABLES,
    RAW_TEAMS,
    TEAM_FEED,
    TableSchema,
)
from matchlake.session import run_concurrently
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import filter_by_fetch_date
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import read_raw_tables, read_table

_FEED_BATCHES = 2


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five raw tables from existing rows, rerun setup as on a restart, and describe them."""
    warehouse = new_warehouse(spark, data_dir)
    existing_dfs = read_raw_tables(spark, data_dir)
    for _ in ("first start", "restart"):
        setup.create_raw_tables(warehouse, existing_dfs)
    return setup.describe_raw_tables(warehouse)


def enforce_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert both feeds with primary key checks, and report which ids were accepted or quarantined."""

    def insert_feed(table: TableSchema, feed: TableSchema) -> DataFrame:
        export_df = merges.to_raw_rows(read_table(spark, data_dir, feed).distinct())
        export_df = materialize(
            export_df.select("*", *named_exprs(raw_payload="string(NULL)"))
        )
        return primary_keys.insert_export(warehouse, table, export_df)

    warehouse = new_warehouse(spark, data_dir, RAW_MATCHES, RAW_TEAMS)
    tasks = partial(insert_feed, RAW_MATCHES, MATCH_FEED), partial(
        insert_feed, RAW_TEAMS, TEAM_FEED
    )
    match_report_df, team_report_df = run_concurrently(spark, tasks)
    return match_report_df.union(team_report_df)


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert matches from all match documents, updating the status and result of existing rows."""
    return _load_and_read_table(spark, data_dir, RAW_MATCHES)


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert teams from all team documents, updating the name of existing rows."""
    return _load_and_read_table(spark, data_dir, RAW_TEAMS)


def load_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each season's standings with the latest published snapshot."""
    return _load_and_read_table(spark, data_dir, RAW_STANDINGS)


def load_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each season's scorers with the latest published snapshot."""
    return _load_and_read_table(spark, data_dir, RAW_SCORERS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per document to the load log, with its record count or its error."""
    return _load_and_read_table(spark, data_dir, EXTRACTION_LOG)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the latest day for all competitions, and count the rows written."""
    jobs = DailyJobs(
        new_landing_zone(spark), new_warehouse(spark, data_dir, *RAW_TABLES)
    )
    loaded_at = utc_now()
    latest_date = max(_fetch_days(spark, data_dir), default=loaded_at.date())
    jobs.landing.land(
        filter_by_fetch_date(read_responses(spark, data_dir), latest_date)
    )
    jobs.load_day(competitions=None, day=latest_date, loaded_at=loaded_at)
    return _raw_counts(
        jobs, rows_written=f"count_if(extracted_at = {sql_timestamp(loaded_at)})"
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh for the latest day, and return the published cup summary."""
    jobs = DailyJobs(
        new_landing_zone(spark), new_warehouse(spark, data_dir, *RAW_TABLES)
    )
    latest_date = max(_fetch_days(spark, data_dir), default=None)
    result = jobs.refresh(read_table(spark, data_dir, API_SNAPSHOTS), day=latest_date)
    return sort_by_league_order(result.models["cup_team_summary"])


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: load each day, interrupt the last after two tables, then resume."""
    jobs = DailyJobs(
        new_landing_zone(spark), new_warehouse(spark, data_dir, *RAW_TABLES)
    )
    fetch_dates = _fetch_days(spark, data_dir)
    jobs.land(read_responses(spark, data_dir))

    def should_stop(load_id: str, table: str) -> bool:
        return load_id.startswith(str(fetch_dates[-1])) and table in (
            RAW_TEAMS.name,
            RAW_SCORERS.name,
        )

    with suppress(LoadStopped):
        DailyJobs(jobs.landing, jobs.warehouse, stop=should_stop).catch_up(
            None, fetch_dates
        )
    DailyJobs(jobs.landing, jobs.warehouse).catch_up(None, fetch_dates)
    return _raw_counts(jobs, last_extracted_at="max(extracted_at)")


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw tables and models from the landed files alone, and return the match facts."""
    jobs = DailyJobs(new_landing_zone(spark), new_warehouse(spark, data_dir))
    jobs.land(read_responses(spark, data_dir))
    jobs.replay()
    return publish_models(jobs.warehouse)["match_facts"]


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest day's landed files and those required for a rebuild; expire the rest."""
    jobs = DailyJobs(new_landing_zone(spark), new_warehouse(spark, data_dir))
    jobs.land(read_responses(spark, data_dir))
    documents_df = read_table(spark, data_dir, API_SNAPSHOTS).filter(
        col("endpoint").isin(*ENDPOINTS)
    )
    [latest_date] = documents_df.selectExpr("date(max(fetched_at))").first()
    return retain_needed_files(
        jobs, DailyArchive(jobs.warehouse), latest_date or date.min
    )


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match feed into the stored matches, updating only status and result."""
    warehouse = new_warehouse(spark, data_dir, RAW_MATCHES)
    merged_df = merges.upsert_matches(
        warehouse, read_table(spark, data_dir, MATCH_FEED)
    )
    return merged_df.drop("raw_payload")


def upsert_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the team feed into the stored teams, and report the merge outcome for each team."""
    warehouse = new_warehouse(spark, data_dir, RAW_TEAMS)
    merged_df = merges.upsert_teams(warehouse, read_table(spark, data_dir, TEAM_FEED))
    return merged_df.drop("raw_payload")


def merge_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match feed with every column updatable, and return the net changes."""
    warehouse = new_warehouse(spark, data_dir, RAW_MATCHES)
    return merges.merge_match_changes(
        warehouse, read_table(spark, data_dir, MATCH_FEED)
    )


def incremental_summary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match feed in batches, update team totals incrementally, and return the changed totals."""
    warehouse = new_warehouse(spark, data_dir, RAW_MATCHES)
    totals_table = totals.current_totals(warehouse).table
    initial_df = totals_table.read()
    feed_df = read_table(spark, data_dir, MATCH_FEED)
    for batch_index, batch_df in enumerate(
        split_by_range(feed_df, "fetched_at", _FEED_BATCHES)
    ):
        totals.merge_into_totals(warehouse, batch_df, f"feed-{batch_index}")
    return totals.changed_totals(initial_df, totals_table.read())


def _load_and_read_table(
    spark: SparkSession, data_dir: str, table: TableSchema
) -> DataFrame:
    warehouse = new_warehouse(spark, data_dir, table)
    Loader(warehouse, [table]).load(read_responses(spark, data_dir))
    return warehouse.raw(table).read()


def _fetch_days(spark: SparkSession, data_dir: str) -> list[date]:
    dates_df = read_table(spark, data_dir, API_SNAPSHOTS).select(
        *named_exprs(day="date(fetched_at)")
    )
    return sorted(row.day for row in dates_df.distinct().collect())


def _raw_counts(jobs: DailyJobs, **agg_exprs: str) -> DataFrame:
    grouped = setup.raw_row_metadata(jobs.warehouse).groupBy(
        "table_name", "competition_code"
    )
    return grouped.agg(*named_exprs(row_count="count(*)", **agg_exprs))
