"""Daily pipeline: land responses, load the day's files, publish models and run quality checks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from matchlake.functions.expressions import named_exprs, sql_timestamp
from matchlake.operators.checks import require_passed
from matchlake.plans.load import Loader, LoadReport, RetryPolicy, StopSignal
from matchlake.plans.models import WORLD_CUP, publish_models
from matchlake.plans.quality import store_report
from matchlake.schemas import ENDPOINTS, RAW_TABLES, TableSchema
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import (
    FILE_KEY,
    LISTING_SCHEMA,
    LandingZone,
    filter_by_fetch_date,
    latest_response_per_file,
)
from matchlake.sources.warehouse import Warehouse

# Competitions included in the scheduled run, in load order.
SCHEDULED_COMPETITIONS = (WORLD_CUP, "BSA")

_FILE_ORDER = ("snapshot_date", "competition_turn", "competition_code", "endpoint_turn")
_FETCH_TIMES_SCHEMA = """competition_code string, snapshot_date date, endpoint string,
                  fetched_at timestamp_ntz"""
_CATCH_UP_SCHEMA = (
    f"{LISTING_SCHEMA}, competition_turn bigint, batch string, is_loaded boolean"
)
_RUNS_SCHEMA = """snapshot_date date, started_at timestamp_ntz, documents bigint,
           rejected_documents bigint, failed_checks bigint, status string"""
# Parse a long backlog in chunks of this many days to limit the work lost in a crash.
_DAYS_PER_SCAN = 31


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh. The models stay published whether or not it passed."""

    load: LoadReport
    models: dict[str, DataFrame]
    checks: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.load.passed and self.failed_checks == 0

    def require_passed(self) -> None:
        self.load.require_passed()
        require_passed(self.checks)


class DailyJobs:
    """Jobs that load files from a landing zone or archive into a warehouse.

    A ``competitions`` list also sets the load order, which determines the competition stored for
    a team that appears in several. ``None`` selects all competitions, in ascending order.
    """

    def __init__(
        self,
        landing: LandingZone | DailyArchive,
        warehouse: Warehouse,
        tables: Sequence[TableSchema] = RAW_TABLES,
        retry: RetryPolicy = RetryPolicy(),
        stop: StopSignal | None = None,
    ) -> None:
        self.landing = landing
        self.warehouse = warehouse
        self._retry = retry
        self._loader = Loader(warehouse, tables, retry, stop)
        # Landed files contain only the response body, so fetch times are tracked separately.
        self._fetch_times = warehouse.table(
            "fetch_times", _FETCH_TIMES_SCHEMA, FILE_KEY
        )
        self._caught_up = warehouse.table("caught_up_files", _CATCH_UP_SCHEMA, FILE_KEY)

    def land(self, responses: DataFrame) -> None:
        """Land responses and record their fetch times, unless an archive already stores them."""
        self._retry.run(lambda: self.landing.land(responses))
        if isinstance(self.landing, LandingZone):
            self._retry.run(
                lambda: self._fetch_times.replace(latest_response_per_file(responses))
            )

    def listing(
        self,
        competitions: Sequence[str] | None = None,
        days: Sequence[date] | None = None,
    ) -> DataFrame:
        """List the selected files. Externally landed files use their write time as fetch time."""
        files = self.landing.listing(competitions, days)
        if isinstance(self.landing, LandingZone) and self._fetch_times.exists():
            fetch_times = self._fetch_times.read(near=files).withColumnRenamed(
                "fetched_at", "noted_at"
            )
            if days is not None:
                fetch_times = fetch_times.filter(col("snapshot_date").isin(days))
            files = files.join(fetch_times, list(FILE_KEY), "left")
            files = files.withColumn("fetched_at", coalesce("noted_at", "fetched_at"))
        load_order = _position_in_list("competition_code", competitions or ())
        return files.drop("noted_at").withColumn("competition_turn", load_order)

    def load_day(
        self,
        competitions: Sequence[str] | None = (WORLD_CUP,),
        day: date | None = None,
        loaded_at: datetime | None = None,
        batch: str | None = None,
    ) -> LoadReport:
        """Load one day's files, by default today's (UTC). Missing files are silently skipped.

        Rows are timestamped with ``loaded_at`` if given, otherwise with their file's fetch time.
        Without a ``batch`` name, every call is a new load that logs the files again. One row with
        the load status is appended to ``daily_loads``.
        """
        started_at = utc_now()
        day, report = day or started_at.date(), None
        try:
            report = self._load(competitions, [day], loaded_at, batch)
            return report
        finally:
            self._record("daily_loads", day, started_at, report)

    def catch_up(
        self, competitions: Sequence[str] | None, days: Iterable[date]
    ) -> dict[date, LoadReport]:
        """Backfill, in date order, files no catch-up has loaded, including late or refetched ones.

        Files are assigned to named batches in ``caught_up_files`` before any is read. After a
        crash, the next call first resumes exactly those batches, partway through a day if needed.
        Rejected files do not block progress. Returns a report for each day processed.
        """
        resumed = self._finish_assigned() if self._caught_up.exists() else {}
        files = self.listing(competitions, sorted(set(days)))
        pending = files.join(
            self._caught_up.read(near=files), [*FILE_KEY, "fetched_at"], "left_anti"
        )
        batch_exprs = named_exprs(
            batch=f"snapshot_date || '-{uuid.uuid4().hex}'", is_loaded="false"
        )
        self._retry.run(
            lambda: self._caught_up.replace(pending.select("*", *batch_exprs))
        )
        reports = resumed.copy()
        for day, report in self._finish_assigned().items():
            reports[day] = resumed[day] + report if day in resumed else report
        return reports

    def replay(self, competitions: Sequence[str] | None = None) -> LoadReport:
        """Load every landed day in one pass, with the same result as one load per day."""
        return self._load(competitions, days=None)

    def refresh(
        self,
        responses: DataFrame | None = None,
        competitions: Sequence[str] | None = SCHEDULED_COMPETITIONS,
        day: date | None = None,
    ) -> RefreshResult:
        """Run the scheduled refresh. Without ``responses``, the day's files must already be landed.

        Check results are stored as ``quality_report``, and one row with the run status is
        appended to ``refresh_runs``.
        """
        started_at = utc_now()
        day = day or started_at.date()
        report = None
        failed_checks = None
        try:
            result = self._refresh(responses, competitions, day)
            report, failed_checks = result.load, result.failed_checks
            return result
        finally:
            self._record("refresh_runs", day, started_at, report, failed_checks)

    def _refresh(
        self, responses: DataFrame | None, competitions: Sequence[str] | None, day: date
    ) -> RefreshResult:
        if responses is not None:
            day_responses = filter_by_fetch_date(responses, day)
            if competitions is not None:
                day_responses = day_responses.filter(
                    col("competition_code").isin(list(competitions))
                )
            self.land(day_responses)
        report = self._load(competitions, [day])
        models = self._retry.run(lambda: publish_models(self.warehouse))
        checks = self._retry.run(lambda: store_report(self.warehouse, models))
        return RefreshResult(
            report, models, checks, checks.filter("NOT passed").count()
        )

    def _load(
        self,
        competitions: Sequence[str] | None,
        days: Sequence[date] | None,
        loaded_at: datetime | None = None,
        batch: str | None = None,
    ) -> LoadReport:
        files = self.listing(competitions, days)
        if loaded_at is not None:
            files = files.withColumn("fetched_at", expr(sql_timestamp(loaded_at)))
        return self._loader.load(self._opened(files), _FILE_ORDER, batch)

    def _finish_assigned(self) -> dict[date, LoadReport]:
        pending = self._caught_up.read().filter("NOT is_loaded")
        batches = sorted(pending.select("snapshot_date", "batch").distinct().collect())
        # Batches finish in order, so every batch up to the last logged one is complete.
        logged_positions = (
            n
            for n, row in enumerate(batches, start=1)
            if self._loader.has_loaded(row.batch)
        )
        reports = {}
        for chunk in batched(
            batches[max(logged_positions, default=0) :], _DAYS_PER_SCAN
        ):
            days, batch_names = zip(*chunk)
            files = self._opened(pending.filter(col("snapshot_date").isin(*days)))
            reports.update(
                zip(days, self._loader.load_batches(files, _FILE_ORDER, batch_names))
            )
        if batches:
            loaded = pending.withColumn("is_loaded", lit(True))
            self._retry.run(lambda: self._caught_up.replace(loaded))
        return reports

    def _opened(self, files: DataFrame) -> DataFrame:
        return self.landing.open(files).withColumn(
            "endpoint_turn", _position_in_list("endpoint", ENDPOINTS)
        )

    def _record(
        self,
        table: str,
        day: date,
        started_at: datetime,
        report: LoadReport | None,
        failed_checks: int | None = None,
    ) -> None:
        """Append a row to a run log table. An aborted run has null counts."""
        run = {
            "snapshot_date": day,
            "started_at": started_at,
            "documents": report and report.documents,
            "rejected_documents": report and report.rejected,
            "failed_checks": failed_checks,
            "status": (
                "passed" if report and report.passed and not failed_checks else "failed"
            ),
        }
        run_df = self.warehouse.spark.createDataFrame(
            pa.Table.from_pylist([run]), _RUNS_SCHEMA
        )
        batch = uuid.uuid4().hex
        self._retry.run(
            lambda: self.warehouse.table(table, _RUNS_SCHEMA).append(run_df, batch)
        )


def _position_in_list(column: str, values: Iterable[str]) -> Column:
    return array_position(lit(list(values)).cast("array<string>"), col(column))
