"""Load reliability metrics computed from the extraction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    to_date,
)

from matchlake.functions.expressions import last_by, named_exprs, struct_of
from matchlake.operators.joins import join_aggregate
from matchlake.operators.sequences import Sequences, TrailingValues
from matchlake.schemas import ENDPOINTS

LOG_ORDER = ("extracted_at", "id")

_SOURCE = ("competition_code", "endpoint")
_BASELINE_LOADS = 7


def load_health(log: DataFrame) -> DataFrame:
    """Compute the error rate, last success and staleness for each competition and endpoint."""
    log = log.filter("extracted_at IS NOT NULL")
    sort_key = struct_of(LOG_ORDER)
    last_successes = (
        log.filter("status = 'success'")
        .groupBy(*_SOURCE)
        .agg(
            *named_exprs(
                success=last_by([f"{sort_key} AS place", "records_loaded"], LOG_ORDER)
            )
        )
    )
    error_count = "count_if(status = 'error')"
    is_after_last_success = f"(success IS NULL OR {sort_key} > success.place)"
    return (
        join_aggregate(log, last_successes, _SOURCE, "left")
        .groupBy(*_SOURCE)
        .agg(
            *named_exprs(
                loads="count(*)",
                errors=error_count,
                error_rate=f"{error_count} / count(*)",
                empty_loads="count_if(status = 'success' AND records_loaded = 0)",
                last_status=f"max_by(status, {sort_key})",
                last_success_at="max(success.place.extracted_at)",
                last_records="max(success.records_loaded)",
                errors_since_success=f"count_if(status = 'error' AND {is_after_last_success})",
            )
        )
        .withColumn(
            "is_stale", ~to_date("last_success_at").eqNullSafe(_latest_day(log))
        )
    )


def missing_loads(log: DataFrame) -> DataFrame:
    """Find date ranges with no successful load for each competition and endpoint.

    Gaps are derived from the days with a successful load, so no date spine is needed. The log is
    aggregated to daily rows before any window function is applied.
    """
    log = log.dropna(subset=["competition_code", "extracted_at"])
    daily_loads = log.groupBy(*_SOURCE, *named_exprs(day="date(extracted_at)")).agg(
        *named_exprs(
            covered="bool_or(status <=> 'success')", errors="count_if(status = 'error')"
        )
    )
    # Mark the day before a competition's first load as covered, so that every gap has a start.
    sentinel_days = (
        log.groupBy("competition_code")
        .agg(
            *named_exprs(day="date(min(extracted_at)) - 1", covered="true", errors="0L")
        )
        .withColumn("endpoint", explode(lit(list(ENDPOINTS))))
    )
    day_window = Window.partitionBy(*_SOURCE).orderBy("day")
    interval_window = Window.partitionBy(*_SOURCE).orderBy("covered_on")
    intervals = (
        daily_loads.filter(col("endpoint").isin(*ENDPOINTS))
        .unionByName(sentinel_days)
        .withColumn("covered_on", expr("max(if(covered, day, NULL))").over(day_window))
        .groupBy(*_SOURCE, "covered_on")
        .agg(*named_exprs(errors="sum(if(covered, 0, errors))"))
        .withColumns({"next_covered": lead("covered_on").over(interval_window)})
        .withColumn("gap_end", coalesce(date_sub("next_covered", 1), _latest_day(log)))
    )
    return intervals.filter("gap_end > covered_on").select(
        *_SOURCE,
        *named_exprs(
            gap_start="covered_on + 1",
            gap_end="gap_end",
            gap_days="datediff(gap_end, covered_on)",
            errors="errors",
            is_open="next_covered IS NULL",
        ),
    )


def volume_anomalies(log: DataFrame) -> DataFrame:
    """Find successful loads with under half or over twice the median volume of the prior seven."""
    loads = (
        log.filter("status = 'success'")
        .select("id", *_SOURCE, "extracted_at", "records_loaded")
        .dropna()
    )
    median = f"sort_array(slice(recent, 1, {_BASELINE_LOADS}))[{_BASELINE_LOADS // 2}]"
    direction = """CASE WHEN 2L * records_loaded < baseline THEN 'low'
                        WHEN records_loaded > 2L * baseline THEN 'high' END"""
    return (
        Sequences.of(loads, _SOURCE, LOG_ORDER)
        .measure(recent=TrailingValues("records_loaded", _BASELINE_LOADS + 1))
        .rows.select(
            *loads.columns,
            *named_exprs(
                baseline=f"if(size(recent) > {_BASELINE_LOADS}, {median}, NULL)"
            ),
        )
        .withColumn("direction", expr(direction))
        .filter("direction IS NOT NULL")
        .withColumnRenamed("id", "log_id")
    )


def _latest_day(log: DataFrame) -> Column:
    return log.agg(*named_exprs(day="date(max(extracted_at))")).scalar()
