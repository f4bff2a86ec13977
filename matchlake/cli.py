"""Command-line interface with one subcommand per job, for manual or scheduled runs.

A command exits with status 1 if a document is rejected or a data quality check fails. Data that
was loaded or published successfully is not rolled back.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.checks import ChecksFailed, require_passed
from matchlake.plans import models, quality, setup
from matchlake.plans.daily import SCHEDULED_COMPETITIONS, DailyJobs
from matchlake.plans.load import DocumentsRejected, RetryPolicy
from matchlake.plans.primary_keys import insert_export
from matchlake.plans.retention import retain_needed_files
from matchlake.queries.catalog import QUERIES
from matchlake.schemas import API_SNAPSHOTS, ENDPOINTS
from matchlake.session import build_session
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import LandingZone
from matchlake.sources.tables import read_raw_tables
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.documents import CurrentStandings, Ingest
from matchlake.streaming.load_log import LoadMonitor, LoadRuns
from matchlake.streaming.matches import (
    LiveTotals,
    Scoreboard,
    MatchFeedFacts,
    StatusChanges,
)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_STREAM_JOBS = {
    job.name: job
    for job in (
        Ingest,
        CurrentStandings,
        Scoreboard,
        LiveTotals,
        MatchFeedFacts,
        StatusChanges,
        LoadMonitor,
        LoadRuns,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (DocumentsRejected, ChecksFailed) as exc:
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    return 0


def _setup(spark: SparkSession, options: Options) -> None:
    """Create any missing raw tables."""
    warehouse = Warehouse(spark, options.warehouse)
    existing_tables = (
        read_raw_tables(spark, options.take_over) if options.take_over else None
    )
    setup.create_raw_tables(warehouse, existing_tables)
    setup.describe_raw_tables(warehouse).show()


def _land_responses(spark: SparkSession, options: Options) -> None:
    """Land fetched responses, one file per competition, day and endpoint."""
    _build_daily_jobs(spark, options).land(_read_responses(spark, options.responses))


def _load(spark: SparkSession, options: Options) -> None:
    """Load one day's landed files into the raw tables."""
    jobs = _build_daily_jobs(spark, options)
    jobs.load_day(
        options.competitions, options.day, batch=options.batch
    ).require_passed()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill a date range, skipping files loaded by a previous backfill."""
    days = (
        options.first + timedelta(n)
        for n in range((options.last - options.first).days + 1)
    )
    for report in (
        _build_daily_jobs(spark, options).catch_up(options.competitions, days).values()
    ):
        report.require_passed()


def _replay(spark: SparkSession, options: Options) -> None:
    """Load all landed days in one pass, normally into a new warehouse, and publish the models."""
    jobs = _build_daily_jobs(spark, options)
    report = jobs.replay(options.competitions)
    models.publish_models(jobs.warehouse)
    report.require_passed()


def _apply_retention(spark: SparkSession, options: Options) -> None:
    """Apply retention so the Parquet archive holds exactly the needed, invalid or recent files."""
    jobs = _build_daily_jobs(spark, options)
    decisions_df = retain_needed_files(
        jobs, DailyArchive(jobs.warehouse), options.cut_off
    )
    decisions_df.groupBy("decision").count().show()


def _insert(spark: SparkSession, options: Options) -> None:
    """Insert exported matches or teams, quarantining rows that would violate the primary key."""
    schema = ENDPOINTS[options.kind]
    export_df = spark.read.schema(schema.ddl).parquet(options.export)
    outcomes_df = insert_export(Warehouse(spark, options.warehouse), schema, export_df)
    outcomes_df.groupBy("outcome").count().show()


def _publish(spark: SparkSession, options: Options) -> None:
    """Rebuild and publish the seven models."""
    published_models = models.publish_models(
        Warehouse(spark, options.warehouse), options.cup
    )
    models.describe_models(published_models).show()


def _check(spark: SparkSession, options: Options) -> None:
    """Run data quality checks on the published models."""
    warehouse = Warehouse(spark, options.warehouse)
    report = quality.store_report(warehouse, models.open_models(warehouse))
    report.show(len(quality.CHECKS), truncate=False)
    require_passed(report)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run the daily pipeline: land, load, publish and check."""
    responses_df = (
        _read_responses(spark, options.responses) if options.responses else None
    )
    _build_daily_jobs(spark, options).refresh(
        responses_df, options.competitions, options.day
    ).require_passed()


def _stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job that watches a directory for new Parquet files."""
    job = _STREAM_JOBS[options.job](Warehouse(spark, options.warehouse))
    job.start(job.watch(options.inbox), options.every).awaitTermination()


def _sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL against the raw tables and, if published, the models."""
    warehouse = Warehouse(spark, options.warehouse)
    setup.open_raw_tables(warehouse)
    with suppress(FileNotFoundError):
        models.open_models(warehouse)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(QUERIES[options.name](spark, options.tables), options)


def _build_daily_jobs(spark: SparkSession, options: Options) -> DailyJobs:
    warehouse = Warehouse(spark, options.warehouse)
    landing = (
        LandingZone(spark, options.landing)
        if options.landing
        else DailyArchive(warehouse)
    )
    return DailyJobs(
        landing, warehouse, retry=RetryPolicy(delay_seconds=options.retry_delay)
    )


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_SNAPSHOTS.ddl).parquet(path)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_warehouse_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        return subparser

    def add_file_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = add_warehouse_command(name, handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--landing", help="root of the tree of JSON files")
        source_group.add_argument(
            "--archive", action="store_true", help="use the Parquet archive"
        )
        subparser.add_argument(
            "--retry-delay", type=float, default=300, metavar="SECONDS"
        )
        return subparser

    def add_load_command(
        name: str, handler: Command, default: Sequence[str] | None
    ) -> argparse.ArgumentParser:
        subparser = add_file_command(name, handler)
        help_text = f"codes in load order (default: {' '.join(default or ['all'])})"
        subparser.add_argument(
            "--competitions", nargs="+", default=default, help=help_text
        )
        subparser.add_argument(
            "--all", dest="competitions", action="store_const", const=None
        )
        return subparser

    add_warehouse_command("setup", _setup).add_argument(
        "--take-over", help="folder of existing raw tables"
    )
    add_file_command("land", _land_responses).add_argument(
        "responses", help="Parquet table of responses"
    )

    load_parser = add_load_command("load", _load, [models.WORLD_CUP])
    load_parser.add_argument(
        "--batch", help="a name under which a repeat only finishes this load"
    )
    refresh_parser = add_load_command("refresh", _refresh, SCHEDULED_COMPETITIONS)
    refresh_parser.add_argument(
        "--responses", help="Parquet table of responses to land first"
    )
    for daily_parser in (load_parser, refresh_parser):
        daily_parser.add_argument(
            "--day", type=date.fromisoformat, help="default: today, UTC"
        )

    backfill_parser = add_load_command("catch-up", _backfill, None)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    add_load_command("replay", _replay, None)
    retain_parser = add_file_command("retain", _apply_retention)
    retain_parser.add_argument(
        "cut_off", type=date.fromisoformat, help="files from this day on all stay"
    )

    insert_parser = add_warehouse_command("insert", _insert)
    insert_parser.add_argument("kind", choices=["matches", "teams"])
    insert_parser.add_argument(
        "export", help="Parquet table with the raw table's columns"
    )

    publish_parser = add_warehouse_command("publish", _publish)
    publish_parser.add_argument(
        "--cup", default=models.WORLD_CUP, help="competition of the summary"
    )
    add_warehouse_command("check", _check)

    stream_parser = add_warehouse_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("--every", help="keep running, for example '1 minute'")

    sql_parser = add_warehouse_command("sql", _sql)
    sql_parser.add_argument("statement")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("tables", help="folder of input tables")
    for read_parser in (sql_parser, query_parser):
        read_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
