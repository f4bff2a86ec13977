"""Daily pipeline tests, from API responses to validated models. Malformed bodies are synthetic."""

import shutil
from datetime import date, datetime

import pytest

from matchlake.operators.checks import ChecksFailed
from matchlake.plans.daily import DailyJobs, utc_now
from matchlake.plans.load import LoadStopped, RetryPolicy
from matchlake.plans.retention import retain_needed_files
from matchlake.schemas import EXTRACTION_LOG, RAW_SCORERS, RAW_TABLES, RAW_TEAMS
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import LandingZone
from matchlake.sources.warehouse import Warehouse
from tests.support import (
    FIRST_FETCHED_AT,
    failing_writes,
    make_response,
    responses,
    values,
)

DAYS = [date(2026, 6, 1), date(2026, 6, 2)]


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


def make_api_match(match_id, hour, home, away, score, winner, status="FINISHED"):
    return {
        "id": match_id,
        "utcDate": f"2026-06-12T{hour}:00:00Z",
        "status": status,
        "homeTeam": dict(zip(["id", "name"], home)),
        "awayTeam": dict(zip(["id", "name"], away)),
        "score": {"fullTime": dict(zip(["home", "away"], score)), "winner": winner},
    }


HOME_WIN_MATCH = make_api_match(
    100, 18, (10, "Brazil"), (11, "Argentina"), (2, 1), "HOME_TEAM"
)
DRAWN_MATCH = make_api_match(101, 21, (12, "France"), (13, "Germany"), (1, 1), "DRAW")


def read_raw_rows(warehouse):
    """Return the rows of every raw table, excluding surrogate keys."""
    tables = ((schema, warehouse.raw(schema).read()) for schema in RAW_TABLES)
    return [values(df if schema.mutable else df.drop("id")) for schema, df in tables]


def test_refresh_loads_responses_and_publishes_summary(spark, landing, warehouse):
    responses_df = responses(
        spark,
        make_response("matches", [HOME_WIN_MATCH, DRAWN_MATCH]),
        make_response("teams", [{"id": 10, "name": "Brazil", "tla": "BRA"}]),
        make_response("matches", "another day's", day=1),
        make_response("matches", "an unscheduled competition's", code="CL"),
    )
    refresh = DailyJobs(landing, warehouse).refresh(responses_df, day=DAYS[0])
    refresh.require_passed()
    early_kickoff = datetime(2026, 6, 12, 18)
    late_kickoff = datetime(2026, 6, 12, 21)
    assert values(spark.sql("SELECT * EXCEPT (crest_url) FROM cup_team_summary")) == [
        (10, "Brazil", 1, 1, 0, 0, 3, 2, 1, 1, 2.0, 1.0, early_kickoff, "BRA"),
        (11, "Argentina", 1, 0, 0, 1, 0, 1, 2, -1, 1.0, 2.0, early_kickoff, None),
        (12, "France", 1, 0, 1, 0, 1, 1, 1, 0, 1.0, 1.0, late_kickoff, None),
        (13, "Germany", 1, 0, 1, 0, 1, 1, 1, 0, 1.0, 1.0, late_kickoff, None),
    ]
    assert values(warehouse.table("quality_report").read(), "passed") == [(True,)] * 21
    assert values(warehouse.table("refresh_runs").read(), "documents", "status") == [
        (2, "passed")
    ]


def test_failed_check_fails_run_without_filtering_rows(spark, warehouse):
    jobs = DailyJobs(DailyArchive(warehouse), warehouse)
    responses_df = responses(
        spark, make_response("matches", [HOME_WIN_MATCH | {"status": "AWARDED"}])
    )
    for _ in range(2):
        refresh = jobs.refresh(responses_df, day=DAYS[0])
    with pytest.raises(ChecksFailed, match="stg_matches.status accepted_values"):
        refresh.require_passed()
    assert values(refresh.models["match_facts"], "match_id") == [(100,)]
    assert values(warehouse.table("refresh_runs").read(), "status") == [("failed",)] * 2


def test_aborted_refresh_is_recorded_as_failed(landing, warehouse):
    with failing_writes("raw_teams"), pytest.raises(OSError):
        DailyJobs(landing, warehouse, [RAW_TEAMS], RetryPolicy(times=0)).refresh(
            day=DAYS[0]
        )
    runs_df = warehouse.table("refresh_runs").read()
    assert values(runs_df, "snapshot_date", "documents", "status") == [
        (DAYS[0], None, "failed")
    ]


def test_catch_up_loads_previously_empty_day_when_files_arrive(
    spark, landing, warehouse
):
    jobs = DailyJobs(landing, warehouse, [RAW_TEAMS, EXTRACTION_LOG])
    jobs.catch_up(None, DAYS)
    landing.land(responses(spark, make_response("teams", [{"id": 1}])))
    jobs.catch_up(None, DAYS)
    assert values(warehouse.raw(RAW_TEAMS).read(), "id") == [(1,)]


def test_load_day_defaults_to_world_cup_and_current_date(spark, landing, warehouse):
    started_at = utc_now()
    today_offset = (started_at.date() - FIRST_FETCHED_AT.date()).days
    response_specs = [
        (1, today_offset, "WC"),
        (2, today_offset - 1, "WC"),
        (3, today_offset, "BSA"),
    ]
    landing.land(
        responses(
            spark,
            *(
                make_response("teams", [{"id": team_id}], *args)
                for team_id, *args in response_specs
            ),
        )
    )
    DailyJobs(landing, warehouse, [RAW_TEAMS]).load_day()
    [team] = warehouse.raw(RAW_TEAMS).read().collect()
    assert team.id == 1
    assert started_at <= team.extracted_at <= utc_now()


def test_competitions_load_in_the_given_order(spark, landing, warehouse):
    jobs = DailyJobs(landing, warehouse, [RAW_TEAMS, EXTRACTION_LOG])
    team_responses = [
        make_response("teams", [{"id": 1, "name": code}], code=code)
        for code in ("BSA", "WC")
    ]
    jobs.land(
        responses(
            spark,
            *team_responses,
            make_response("scorers", []),
            make_response("matches", []),
        )
    )
    jobs.load_day(["WC", "BSA"], DAYS[0])
    assert values(warehouse.raw(RAW_TEAMS).read(), "competition_code", "name") == [
        ("WC", "BSA")
    ]
    assert values(
        warehouse.raw(EXTRACTION_LOG).read(), "id", "competition_code", "endpoint"
    ) == [
        (1, "WC", "matches"),
        (2, "WC", "teams"),
        (3, "WC", "scorers"),
        (4, "BSA", "teams"),
    ]


def test_resumed_catch_up_and_replay_match_daily_loads(spark, landing, tmp_path):
    responses_df = responses(
        spark,
        make_response(
            "matches", [HOME_WIN_MATCH | {"status": "TIMED", "awayTeam": None}]
        ),
        make_response("teams", [{"id": 10, "name": "Brasil"}]),
        make_response("standings", [{"table": [{"points": 0}]}]),
        make_response("scorers", [{"goals": 1}]),
        make_response("matches", [HOME_WIN_MATCH, DRAWN_MATCH], day=1),
        make_response("teams", '{"teams": [{"id": 10, "na', day=1),
        make_response("standings", [{"table": [{"points": 3}, {"points": 1}]}], day=1),
        make_response("scorers", [{"goals": 2}], day=1),
    )

    def make_jobs(name):
        return DailyJobs(
            landing, Warehouse(spark, str(tmp_path / name)), retry=RetryPolicy(times=0)
        )

    for name in ("daily", "crashed", "replayed"):
        make_jobs(name).land(responses_df)
    for day in DAYS:
        make_jobs("daily").load_day(None, day)
    make_jobs("replayed").replay()

    make_jobs("crashed").catch_up(None, DAYS[:1])
    with failing_writes("raw_scorers"), pytest.raises(OSError):
        make_jobs("crashed").catch_up(None, DAYS)
    assert read_raw_rows(make_jobs("crashed").warehouse) != read_raw_rows(
        make_jobs("daily").warehouse
    )
    assert list(make_jobs("crashed").catch_up(None, DAYS)) == DAYS[1:]
    assert make_jobs("crashed").catch_up(None, DAYS) == {}

    expected = read_raw_rows(make_jobs("daily").warehouse)
    assert [len(rows) for rows in expected] == [2, 1, 2, 1, 8]
    assert (
        read_raw_rows(make_jobs("crashed").warehouse)
        == read_raw_rows(make_jobs("replayed").warehouse)
        == expected
    )


@pytest.mark.parametrize("source", ["files", "archive"])
def test_late_arriving_file_is_loaded_exactly_once_after_stopped_load(
    spark, landing, warehouse, source
):
    def make_jobs(stop=None):
        file_source = landing if source == "files" else DailyArchive(warehouse)
        return DailyJobs(
            file_source, warehouse, [RAW_TEAMS, RAW_SCORERS, EXTRACTION_LOG], stop=stop
        )

    def land_team(code, team_id):
        make_jobs().land(
            responses(spark, make_response("teams", [{"id": team_id}], code=code))
        )

    land_team("WC", 1)
    with pytest.raises(LoadStopped):
        make_jobs(stop=lambda _, table: table == "raw_scorers").catch_up(None, DAYS)
    land_team("BSA", 2)
    assert make_jobs().catch_up(None, DAYS)[DAYS[0]].documents == 2
    land_team("CL", 3)
    assert make_jobs().catch_up(None, DAYS)[DAYS[0]].documents == 1
    expected = [(team_id, FIRST_FETCHED_AT) for team_id in (1, 2, 3)]
    assert values(warehouse.raw(RAW_TEAMS).read(), "id", "extracted_at") == expected
    assert warehouse.raw(EXTRACTION_LOG).read().count() == 3


def test_removing_superseded_folders_does_not_trigger_reload(spark, landing, warehouse):
    jobs = DailyJobs(landing, warehouse, [EXTRACTION_LOG])
    log_table = warehouse.raw(EXTRACTION_LOG)
    jobs.land(
        responses(spark, make_response("teams", []), make_response("teams", [], day=1))
    )
    jobs.catch_up(None, DAYS)
    log_table.overwrite(log_table.read())
    for folder in log_table.superseded_folders():
        shutil.rmtree(folder)
    assert jobs.catch_up(None, DAYS) == {}
    assert log_table.read().count() == 2


def test_load_with_rejected_file_is_recorded_as_failed(spark, landing, warehouse):
    landing.land(
        responses(spark, make_response("teams", "{"), make_response("scorers", []))
    )
    DailyJobs(landing, warehouse, [EXTRACTION_LOG]).load_day(day=DAYS[0])
    runs_df = warehouse.table("daily_loads").read()
    assert values(runs_df, "documents", "rejected_documents", "status") == [
        (2, 1, "failed")
    ]


def test_replay_of_retained_files_matches_full_replay(
    spark, landing, warehouse, tmp_path
):
    team_responses = [
        make_response("teams", [{"id": 1, "name": str(d), "tla": str(d)}], d)
        for d in range(4)
    ]
    scorer_responses = [
        make_response("scorers", [{"goals": day}], day) for day in range(2)
    ]
    full_jobs = DailyJobs(landing, warehouse)
    full_jobs.land(
        responses(
            spark, *team_responses, *scorer_responses, make_response("scorers", [], 2)
        )
    )
    full_jobs.land(responses(spark, make_response("matches", "{")))
    archive = DailyArchive(warehouse)
    decisions_df = retain_needed_files(full_jobs, archive, cut_off=date(2026, 6, 3))
    assert [
        row[2] for row in values(decisions_df, "endpoint", "snapshot_date", "decision")
    ] == [
        "invalid",
        *("expired", "needed", "recent"),
        *("needed", "expired", "recent", "needed"),
    ]
    assert archive.read().count() == 6

    retained_jobs = DailyJobs(archive, Warehouse(spark, str(tmp_path / "thinned")))
    for jobs in (full_jobs, retained_jobs):
        jobs.replay()
    assert read_raw_rows(retained_jobs.warehouse)[:4] == read_raw_rows(warehouse)[:4]
