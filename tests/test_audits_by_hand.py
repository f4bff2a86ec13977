"""Hand-computed tests for change history, audits and monitoring: ties, nulls and boundaries."""

import json
from datetime import date, datetime, timedelta

from matchlake.plans import history, integrity, merges, monitoring, payloads
from matchlake.plans.load import Loader
from matchlake.schemas import (
    EXTRACTION_LOG,
    MATCH_FEED,
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
    TEAM_FEED,
)
from tests.support import make_df, make_finished_match, make_response, responses, values

SEASON = {"competition_code": "WC", "season_id": 1}


def may_datetime(day, hour=0):
    return datetime(2026, 5, day, hour)


def may_date(day):
    return date(2026, 5, day)


def make_feed_row(feed_id, day, **overrides):
    return {
        "feed_id": feed_id,
        "match_id": 1,
        "team_id": 1,
        "fetched_at": may_datetime(day),
    } | overrides


def make_log_row(log_id, day, status="success", records=5, **overrides):
    row = {
        "id": log_id,
        "competition_code": "WC",
        "endpoint": "teams",
        "extracted_at": may_datetime(day),
    }
    return row | {"status": status, "records_loaded": records} | overrides


def test_each_change_creates_match_version_even_with_same_timestamp(spark):
    feed = [
        make_feed_row(1, 1),
        make_feed_row(1, 1),
        make_feed_row(9, 2),
        make_feed_row(3, 3),
        make_feed_row(2, 3, home_score=0),
    ]
    versions_df = history.match_versions(make_df(spark, MATCH_FEED, feed))
    assert values(
        versions_df, "version_no", "home_score", "valid_from", "valid_to", "sightings"
    ) == [
        (1, None, may_datetime(1), may_datetime(3), 2),
        (2, 0, may_datetime(3), may_datetime(3), 1),
        (3, None, may_datetime(3), None, 1),
    ]


def test_name_history_starts_from_stored_name_and_tracks_case_and_null_changes(spark):
    feed = [
        make_feed_row(day, day, name=name)
        for day, name in enumerate(["A", "a", None, None], start=1)
    ]
    teams_df = make_df(spark, RAW_TEAMS, [{"id": 1, "name": "A"}])
    assert values(
        history.team_name_versions(teams_df, make_df(spark, TEAM_FEED, feed))
    ) == [
        (1, 1, "A", None, may_datetime(2), False),
        (1, 2, "a", may_datetime(2), may_datetime(3), False),
        (1, 3, None, may_datetime(3), None, True),
    ]


def test_status_is_forward_filled_on_days_without_feed_rows(spark):
    feed = [
        make_feed_row(1, 1, status="LIVE"),
        make_feed_row(2, 1, home_score=1),
        make_feed_row(3, 3, match_id=2),
    ]
    counts_df = history.status_counts_by_day(
        make_df(spark, MATCH_FEED, [row | SEASON for row in feed])
    )
    assert values(counts_df, "as_of_date", "status", "match_count", "total_goals") == [
        (may_date(1), None, 1, 1),
        (may_date(2), None, 1, 1),
        (may_date(3), None, 2, 1),
    ]


def test_corrections_skip_unfinished_rows_and_include_retracted_results(spark):
    winners = {1: "HOME_TEAM", 3: "HOME_TEAM", 4: "DRAW", 5: None}
    feed = [
        make_feed_row(day, day, status="FINISHED", winner=winner)
        for day, winner in winners.items()
    ]
    corrections_df = history.result_corrections(
        make_df(spark, MATCH_FEED, [*feed, make_feed_row(2, 2)])
    )
    changes = values(
        corrections_df, "feed_id", "home_points_change", "away_points_change"
    )
    assert changes == [(4, -2, 1), (5, -1, -1)]


def test_backfilled_columns_fall_back_to_null_independently(spark):
    payload = {
        "score": {"halfTime": {"home": "-1", "away": 1.0}, "duration": 90},
        "attendance": 2**31,
        "referees": [{"id": 2**40, "name": 'A "B"'}, None],
    }
    matches = [
        {"id": 1, "raw_payload": json.dumps(payload)},
        {"id": 2, "raw_payload": "[]"},
    ]
    backfilled_df = payloads.with_backfilled_columns(
        make_df(spark, RAW_MATCHES, matches)
    )
    assert values(backfilled_df, "id", *payloads.BACKFILLED_COLUMNS) == [
        (1, -1, None, None, None, 2, 2**40, 'A "B"'),
        (2, *[None] * 7),
    ]


def test_drift_treats_invalid_payload_value_as_null(spark):
    payload = {
        "utcDate": "2026-05-02T00:00:00Z",
        "matchday": "n/a",
        "season": {"id": "1"},
    }
    stored_row = {"utc_date": may_datetime(1), "matchday": 3, "season_id": 1}
    matches = [
        stored_row | {"id": 1, "raw_payload": json.dumps(payload)},
        stored_row | {"id": 2},
    ]
    drift_df = payloads.frozen_column_drift(make_df(spark, RAW_MATCHES, matches))
    assert values(
        drift_df, "match_id", "column_name", "stored_value", "payload_value"
    ) == [
        (1, "matchday", "3", None),
        (1, "utc_date", "2026-05-01T00:00:00Z", "2026-05-02T00:00:00Z"),
    ]


def test_repair_updates_ids_with_dependent_columns_and_is_idempotent(spark, warehouse):
    payload = {
        "homeTeam": {"id": 7, "name": None},
        "awayTeam": {"name": "Nobody in particular"},
        "season": {"id": 2, "startDate": "2026-05-09"},
    }
    stored_row = make_finished_match(
        1, 1, 2, 0, 0, home_team_name="Old", away_team_name="Guest"
    )
    stored_row |= {"season_start_date": may_date(1), "season_end_date": may_date(2)}
    table = warehouse.raw(RAW_MATCHES)
    table.overwrite(
        make_df(spark, RAW_MATCHES, [stored_row | {"raw_payload": json.dumps(payload)}])
    )
    assert payloads.repair_frozen_columns(warehouse).count() == 1
    [row] = table.read().collect()
    assert (row.home_team_id, row.home_team_name) == (7, None)
    assert (row.away_team_id, row.away_team_name) == (2, "Guest")
    assert (row.season_id, row.season_start_date, row.season_end_date) == (
        2,
        may_date(9),
        None,
    )
    assert payloads.repair_frozen_columns(warehouse).isEmpty()


def test_repair_preserves_merged_value_until_newer_payload_arrives(spark, warehouse):
    def load_and_repair(kickoff):
        response = make_response(
            "matches", [{"id": 1, "utcDate": f"{kickoff.isoformat()}Z"}]
        )
        Loader(warehouse, [RAW_MATCHES]).load(responses(spark, response))
        return repair_and_get_kickoff()

    def repair_and_get_kickoff():
        payloads.repair_frozen_columns(warehouse)
        return warehouse.raw(RAW_MATCHES).read().first().utc_date

    assert load_and_repair(may_datetime(10)) == may_datetime(10)
    merges.merge_match_changes(
        warehouse,
        make_df(spark, MATCH_FEED, [make_feed_row(1, 1, utc_date=may_datetime(20))]),
    )
    assert repair_and_get_kickoff() == may_datetime(20)
    assert load_and_repair(may_datetime(25)) == may_datetime(25)


def test_fixture_is_overdue_only_when_later_date_has_results(spark):
    matches = [
        make_finished_match(1, 1, 2, 0, 0, utc_date=may_datetime(3, 20)),
        make_finished_match(
            2, 1, 2, 0, 0, utc_date=may_datetime(3, 10), status="TIMED"
        ),
        make_finished_match(
            3, 1, 2, 0, 0, utc_date=may_datetime(2, 23), status="PAUSED"
        ),
        make_finished_match(
            4, 1, 2, 0, 0, utc_date=may_datetime(1), status="CANCELLED"
        ),
        make_finished_match(
            5, 1, 2, 0, 0, utc_date=may_datetime(1), status="TIMED", season_id=2
        ),
    ]
    overdue_df = integrity.overdue_fixtures(make_df(spark, RAW_MATCHES, matches))
    assert values(overdue_df, "match_id", "days_overdue") == [(3, 1)]


def test_orphan_team_uses_most_frequent_name_with_lexicographic_tiebreak(spark):
    rows_by_table = {
        "raw_matches": [
            make_finished_match(1, 5, 1, 0, 0, home_team_name="a"),
            make_finished_match(2, None, 5, 0, 0),
        ],
        "raw_teams": [{"id": 1}],
        "raw_standings": [
            {"id": 1, "team_id": 5, "team_name": "B"},
            {"id": 2, "team_id": 5},
        ],
        "raw_scorers": [{"id": 1, "team_id": 6}],
    }
    schemas = RAW_MATCHES, RAW_TEAMS, RAW_STANDINGS, RAW_SCORERS
    orphans_df = integrity.orphan_teams(
        **{s.name: make_df(spark, s, rows_by_table[s.name]) for s in schemas}
    )
    assert values(orphans_df) == [(5, 1, 1, 2, 0, "B"), (6, 0, 0, 0, 1, None)]


def test_match_problems_allows_shootouts_and_reports_every_violation(spark):
    matches = [
        make_finished_match(1, 1, 2, 1, 1, winner="AWAY_TEAM"),
        make_finished_match(2, 1, 1, 2, 1, winner="DRAW"),
        make_finished_match(3, None, None, 0, 0, winner="draw") | {"home_score": None},
        make_finished_match(4, 1, 2, 1, 0, status=None),
    ]
    problems_df = integrity.match_problems(make_df(spark, RAW_MATCHES, matches))
    assert values(problems_df, "match_id", "problem") == [
        *((2, problem) for problem in ("same_team", "winner_against_score")),
        *((3, problem) for problem in ("no_score", "no_team", "no_winner")),
        (4, "early_winner"),
    ]


def test_fixture_deduplication_prefers_finished_then_latest_then_lowest_id(spark):
    matches = [
        make_finished_match(
            1,
            1,
            2,
            0,
            0,
            utc_date=may_datetime(1),
            extracted_at=may_datetime(9),
            status="TIMED",
        ),
        make_finished_match(2, 1, 2, 0, 0, utc_date=may_datetime(1)),
        make_finished_match(
            3, 1, 2, 0, 0, utc_date=may_datetime(1, 23), extracted_at=may_datetime(5)
        ),
        make_finished_match(
            4, 1, 2, 0, 0, utc_date=may_datetime(1), extracted_at=may_datetime(5)
        ),
        make_finished_match(5, 2, 1, 0, 0, utc_date=may_datetime(1)),
        make_finished_match(6, 1, 2, 0, 0, utc_date=may_datetime(2)),
    ]
    duplicates_df = integrity.duplicate_fixtures(make_df(spark, RAW_MATCHES, matches))
    expected = [(match_id, 4, 3, match_id == 3) for match_id in (1, 2, 3, 4)]
    assert (
        values(duplicates_df, "match_id", "copies", "kept_match_id", "is_kept")
        == expected
    )


def test_standings_reconciliation_uses_first_entry_and_excludes_knockouts(spark):
    base_row = SEASON | {
        "played_games": 1,
        "points": 1,
        "goals_for": 0,
        "goals_against": 0,
    }
    standings = [
        base_row | {"id": 1, "team_id": 1},
        base_row | {"id": 2, "team_id": 1, "points": 9},
        base_row | {"id": 3, "team_id": 2, "goals_for": None},
        base_row | {"id": 4, "team_id": 9},
    ]
    final = make_finished_match(2, 1, 9, 5, 0, stage="FINAL")
    matches = [
        make_finished_match(1, 1, 2, 0, 0),
        final,
        make_finished_match(3, 3, None, 0, 0),
    ]
    reconciliation_df = integrity.reconcile_standings(
        make_df(spark, RAW_MATCHES, matches), make_df(spark, RAW_STANDINGS, standings)
    )
    expected = [
        (1, "equal"),
        (2, "differs"),
        (3, "only_matches"),
        (9, "only_standings"),
    ]
    assert values(reconciliation_df, "team_id", "verdict") == expected


def test_scorer_goals_are_flagged_only_when_above_team_total(spark):
    entries = [(1, 7, 1), (1, 7, 1), (1, None, None), (2, 8, 1)]
    scorers = [
        SEASON | dict(zip(["team_id", "player_id", "goals"], row)) for row in entries
    ]
    reconciliation_df = integrity.reconcile_scorers(
        make_df(spark, RAW_SCORERS, scorers),
        make_df(spark, RAW_MATCHES, [make_finished_match(1, 2, 1, 0, 2)]),
    )
    assert values(reconciliation_df.drop(*SEASON)) == [
        (1, 1, 2, 2, 1.0, False),
        (2, 1, 1, 0, None, True),
    ]


def test_load_health_breaks_timestamp_ties_by_id(spark):
    log_rows = [
        make_log_row(1, 1, "error"),
        make_log_row(2, 1, records=0),
        make_log_row(3, 1, "error"),
        make_log_row(4, 1, None),
        make_log_row(5, 2, endpoint=None),
        make_log_row(6, 3, extracted_at=None),
    ]
    assert values(monitoring.load_health(make_df(spark, EXTRACTION_LOG, log_rows))) == [
        ("WC", None, 1, 0, 0.0, 0, "success", may_datetime(2), 5, 0, False),
        ("WC", "teams", 4, 2, 0.5, 1, None, may_datetime(1), 0, 1, True),
    ]


def test_missing_loads_span_competition_first_date_to_last_log_date(spark):
    log_rows = [
        make_log_row(1, 2, "error"),
        make_log_row(2, 3, records=0),
        make_log_row(3, 5, competition_code="CL"),
    ]
    gaps_df = monitoring.missing_loads(make_df(spark, EXTRACTION_LOG, log_rows))
    assert values(gaps_df.filter("endpoint IN ('teams', 'scorers')")) == [
        ("CL", "scorers", may_date(5), may_date(5), 1, 0, True),
        ("WC", "scorers", may_date(2), may_date(5), 4, 0, True),
        ("WC", "teams", may_date(2), may_date(2), 1, 1, False),
        ("WC", "teams", may_date(4), may_date(5), 2, 0, True),
    ]


def test_volume_at_exactly_half_or_double_baseline_is_not_anomalous(spark):
    counts = [10, 10, 10, 10, 10, 10, 99, 5, 20, 4, 21]
    log_rows = [
        make_log_row(
            n, 1, records=count, extracted_at=may_datetime(1) + timedelta(hours=n)
        )
        for n, count in enumerate(counts)
    ]
    anomalies_df = monitoring.volume_anomalies(make_df(spark, EXTRACTION_LOG, log_rows))
    assert values(anomalies_df, "log_id", "baseline", "direction") == [
        (9, 10, "low"),
        (10, 10, "high"),
    ]
