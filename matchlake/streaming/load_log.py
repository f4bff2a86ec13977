"""Streaming jobs over the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchlake.functions.expressions import named_exprs
from matchlake.schemas import EXTRACTION_LOG
from matchlake.streaming.job import StreamJob

_WINDOW_DURATION = "15 minutes"
# Retries are five minutes apart, so an inactivity gap longer than this ends a run.
_SESSION_GAP = "10 minutes"


class LoadMonitor(StreamJob):
    """Counts loads, errors and records per endpoint in 15-minute tumbling windows."""

    name = "load_monitor"
    source = EXTRACTION_LOG
    is_stateful = True
    schema = """window_start timestamp_ntz, window_end timestamp_ntz, endpoint string,
        loads bigint, successes bigint, errors bigint, records bigint"""
    key = ("window_start", "endpoint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy(F.window("extracted_at", _WINDOW_DURATION), "endpoint")
            .agg(
                *named_exprs(
                    loads="count(*)",
                    successes="count_if(status = 'success')",
                    errors="count_if(status = 'error')",
                    records="sum(if(status = 'success', coalesce(records_loaded, 0), 0))",
                )
            )
            .select(
                "*", *named_exprs(window_start="window.start", window_end="window.end")
            )
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.replace(batch_df, batch=batch_id)


class LoadRuns(StreamJob):
    """Sessionizes each competition's loads and retries into runs, and reports each run's outcome.

    Spark's session windows would need a watermark, which drops late rows. Instead, runs are
    treated as intervals, and each batch is merged with only the existing runs it could affect.
    """

    name = "load_runs"
    source = EXTRACTION_LOG
    schema = """competition_code string, run_start timestamp_ntz, run_end timestamp_ntz,
        loads bigint, errors bigint,
        last_row struct<extracted_at: timestamp_ntz, id: bigint, is_error: boolean>"""
    key = ("competition_code", "run_start")
    bucket_by = ("competition_code",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each log row into a single-load run."""
        return stream_df.dropna(subset=["competition_code", "extracted_at"]).select(
            "competition_code",
            *named_exprs(
                run_start="extracted_at",
                run_end="extracted_at",
                loads="1L",
                errors="bigint(status <=> 'error')",
                last_row="struct(extracted_at, id, status <=> 'error' AS is_error)",
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Rows in the same gap-sized tumbling window belong to one run. Pre-aggregating them bounds
        # the window function's input by the time span, regardless of a competition's volume.
        partial_runs = _merged(
            batch_df.withColumn("part", F.window("run_start", _SESSION_GAP))
        )
        time_bounds = batch_df.groupBy("competition_code").agg(
            *named_exprs(
                earliest=f"min(run_start) - INTERVAL {_SESSION_GAP}",
                latest=f"max(run_end) + INTERVAL {_SESSION_GAP}",
            )
        )
        affected_runs = (
            self.table.read(near=batch_df)
            .join(time_bounds, "competition_code")
            .filter("run_end >= earliest AND run_start <= latest")
            .drop("earliest", "latest")
        )
        window = Window.partitionBy("competition_code").orderBy("run_start", "last_row")
        max_prior_end = F.max("run_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_run = f"int(coalesce(run_start > ended + INTERVAL {_SESSION_GAP}, true))"
        merged_runs = _merged(
            affected_runs.unionByName(partial_runs)
            .withColumn("ended", max_prior_end)
            .withColumn("part", expr(f"sum({is_new_run})").over(window))
        )
        self.table.replace(merged_runs, cleared=affected_runs, batch=batch_id)

    def read(self) -> DataFrame:
        outcome = """CASE WHEN errors = 0 THEN 'clean'
                          WHEN last_row.is_error THEN 'failed' ELSE 'recovered' END"""
        return self.table.read().withColumn("outcome", expr(outcome)).drop("last_row")


def _merged(runs: DataFrame) -> DataFrame:
    """Aggregate runs into one row per competition and ``part``."""
    agg_exprs = named_exprs(
        run_start="min(run_start)",
        run_end="max(run_end)",
        loads="sum(loads)",
        errors="sum(errors)",
        last_row="max(last_row)",
    )
    return runs.groupBy("competition_code", "part").agg(*agg_exprs).drop("part")
