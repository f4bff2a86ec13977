"""Tests comparing sketch-based approximations with exact results."""

from collections import defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest

from matchlake.plans.estimates import column_profile
from matchlake.queries import audits
from matchlake.schemas import ENDPOINTS, MATCH_FEED
from tests.support import read_rows, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_distinct_count(items):
    return pytest.approx(len(set(items) - {None}), rel=0.03)


def test_feed_coverage(spark, folder):
    feed_rows = read_rows(folder, MATCH_FEED)
    first_day = min(row["fetched_at"] for row in feed_rows).date()
    rows_by_period = defaultdict(list)
    for row in feed_rows:
        day = row["fetched_at"].date()
        week_start = day - timedelta(day.weekday())
        for period in [("day", day), ("week", week_start), ("total", first_day)]:
            rows_by_period[period].append(row)
    assert values(audits.approx_feed_coverage(spark, folder)) == [
        (
            *period,
            len(rows),
            approx_distinct_count(row["match_id"] for row in rows),
            approx_distinct_count(
                row[f"{side}_team_id"] for row in rows for side in ("home", "away")
            ),
        )
        for period, rows in sorted(rows_by_period.items())
    ]


def test_result_delay(spark, folder):
    first_finished_by_match = {}
    delays_by_competition = defaultdict(list)
    for row in sorted(
        read_rows(folder, MATCH_FEED), key=lambda r: (r["fetched_at"], r["feed_id"])
    ):
        if row["status"] == "FINISHED":
            first_finished_by_match.setdefault(row["match_id"], row)
    for row in first_finished_by_match.values():
        if row["utc_date"]:
            delay = row["fetched_at"] - row["utc_date"]
            delays_by_competition[row["competition_code"]].append(
                delay.total_seconds() / 60
            )

    estimates = values(audits.approx_result_delay(spark, folder))
    assert [row[0] for row in estimates] == sorted(delays_by_competition)
    for code, count, *quantiles, max_delay in estimates:
        sorted_delays = sorted(delays_by_competition[code])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = floor((probability - 0.01) * count)
            max_rank = ceil((probability + 0.01) * count)
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, count) - 1]
            )


def test_column_profile(spark, folder):
    expected = []
    for schema in ENDPOINTS.values():
        rows = read_rows(folder, schema)
        for column in set(schema.columns) - {"raw_payload"}:
            column_values = [row[column] for row in rows]
            null_count = column_values.count(None)
            expected.append(
                (
                    schema.name,
                    column,
                    len(rows),
                    null_count,
                    approx_distinct_count(column_values),
                )
            )
    assert values(audits.approx_column_profile(spark, folder)) == sorted(expected)


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    profile_df = column_profile({"numbers": spark.range(1_000_000)})
    assert profile_df.first().approx_distinct == pytest.approx(1_000_000, rel=0.03)
