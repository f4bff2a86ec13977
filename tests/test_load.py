"""Tests for loading responses into the raw tables. The invalid response bodies are synthetic."""

import json

import pytest

from matchlake.plans import setup
from matchlake.plans.load import (
    DocumentsRejected,
    Loader,
    LoadReport,
    LoadStopped,
    RetryPolicy,
)
from matchlake.plans.primary_keys import quarantine_table
from matchlake.schemas import (
    ENDPOINTS,
    EXTRACTION_LOG,
    RAW_MATCHES,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TABLES,
    RAW_TEAMS,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse
from tests.support import (
    failing_writes,
    make_df,
    make_response,
    responses,
    count_scanned_rows,
    values,
)

NO_DELAY_RETRY = RetryPolicy(delay_seconds=0)


def load(warehouse, schema, *fetched):
    Loader(warehouse, [schema]).load(responses(warehouse.spark, *fetched))
    return warehouse.raw(schema).read()


def load_in_turn(loader, days, *fetched):
    responses_df = responses(loader.warehouse.spark, *fetched)
    responses_df = responses_df.selectExpr("*", "string(day(fetched_at) - 1) AS batch")
    return loader.load_batches(
        responses_df, ["snapshot_id"], [str(day) for day in days]
    )


def test_match_upsert_updates_result_and_preserves_date_and_teams(warehouse):
    initial_match = {
        "id": 1,
        "utcDate": "2026-06-12T18:00:00Z",
        "score": {"fullTime": {"away": 1}},
    }
    updated_match = {"id": 1, "homeTeam": {"id": 5}, "score": {"fullTime": {"home": 2}}}
    load(warehouse, RAW_MATCHES, make_response("matches", [initial_match]))
    [row] = load(
        warehouse, RAW_MATCHES, make_response("matches", [updated_match], day=1)
    ).collect()
    assert (row.utc_date.day, row.home_team_id) == (12, None)
    assert (row.home_score, row.away_score, row.extracted_at.day) == (2, None, 2)
    assert json.loads(row.raw_payload) == updated_match


def test_team_upsert_preserves_first_competition_for_duplicate_ids(warehouse):
    teams_df = load(
        warehouse,
        RAW_TEAMS,
        make_response(
            "teams", [{"id": 1, "name": "A", "tla": "AAA"}, {"id": 1, "tla": "BBB"}]
        ),
        make_response("teams", [{"id": 1, "name": "C", "tla": "CCC"}], code="BSA"),
    )
    assert values(teams_df, "competition_code", "name", "tla") == [("WC", "C", "AAA")]


def test_empty_standings_list_preserves_season_rows_but_empty_groups_delete_them(
    warehouse,
):
    groups = [{"table": [{"points": 3}]}]
    load(
        warehouse,
        RAW_STANDINGS,
        *(make_response("standings", groups, season=s) for s in (1, 2)),
    )
    updates = make_response("standings", [], season=1), make_response(
        "standings", [{"table": []}], season=2
    )
    assert values(load(warehouse, RAW_STANDINGS, *updates), "id", "season_id") == [
        (1, 1)
    ]


def test_scorer_reload_assigns_new_ids_without_duplicates_for_null_season(warehouse):
    response = make_response("scorers", [{"goals": 5}, {"goals": 4}], season=None)
    assert values(load(warehouse, RAW_SCORERS, response), "id", "goals") == [
        (1, 5),
        (2, 4),
    ]
    assert values(load(warehouse, RAW_SCORERS, response), "id", "goals") == [
        (3, 5),
        (4, 4),
    ]


def test_rejects_entire_invalid_document_and_loads_valid_documents(spark, warehouse):
    fetched = [
        make_response("teams", [{"id": 1}, {"id": "n/a"}]),
        make_response("teams", [{"id": 2}]),
    ]
    report = Loader(warehouse).load(
        responses(spark, *fetched, make_response("matches", []))
    )
    assert values(warehouse.raw(RAW_TEAMS).read(), "id") == [(2,)]
    log_df = warehouse.raw(EXTRACTION_LOG).read()
    assert values(log_df, "id", "records_loaded", "status", "error_message") == [
        (1, 0, "error", "bad_value: not a valid bigint: n/a"),
        (2, 1, "success", None),
        (3, 0, "success", None),
    ]
    assert report == LoadReport(documents=3, rejected=1, records=1)
    with pytest.raises(DocumentsRejected):
        report.require_passed()


def test_retries_failed_step_at_most_twice(spark, warehouse):
    loader = Loader(warehouse, [RAW_TEAMS, EXTRACTION_LOG], NO_DELAY_RETRY)
    fetched = responses(spark, make_response("teams", [{"id": 1}]))
    with failing_writes("raw_teams") as attempts, pytest.raises(OSError):
        loader.load(fetched, batch="monday")
    assert len(attempts) == 3
    assert not loader.has_loaded("monday")
    assert warehouse.raw(EXTRACTION_LOG).read().isEmpty()

    with failing_writes("raw_teams", times=2):
        loader.load(fetched, batch="monday")
    assert loader.has_loaded("monday")
    assert warehouse.raw(EXTRACTION_LOG).read().count() == 1


def test_multi_batch_load_scans_target_table_once(spark, warehouse):
    existing_df = spark.range(10_000).selectExpr("id", "sha(string(id)) AS stage")
    Warehouse(spark, warehouse.root, {RAW_MATCHES.name: existing_df}).raw(
        RAW_MATCHES
    ).create()
    fetched = [
        make_response("matches", [{"id": 7, "status": str(day)}], day)
        for day in range(3)
    ]
    loader = Loader(warehouse, [RAW_MATCHES])
    assert (
        0 < count_scanned_rows(spark, load_in_turn, loader, range(3), *fetched) < 11_000
    )
    loaded_df = warehouse.raw(RAW_MATCHES).read()
    assert values(loaded_df, "id", "stage") == values(existing_df)
    assert values(loaded_df.filter("status IS NOT NULL"), "id", "status") == [(7, "2")]


def test_multi_batch_load_scans_initial_rows_of_surrogate_key_table_once(
    spark, warehouse
):
    select_exprs = (
        "nullif(id DIV 2, 0) AS id",
        "'WC' AS competition_code",
        "sha(string(id)) team_name",
    )
    existing_df = materialize(spark.range(10_000).selectExpr(*select_exprs))
    loader = Loader(
        Warehouse(spark, warehouse.root, {RAW_SCORERS.name: existing_df}), [RAW_SCORERS]
    )
    fetched = [make_response("scorers", [{"goals": day}], day) for day in range(2)]
    assert (
        0 < count_scanned_rows(spark, load_in_turn, loader, range(2), *fetched) < 11_000
    )
    loaded_df = warehouse.raw(RAW_SCORERS).read()
    assert values(
        loaded_df.filter("season_id IS NULL"), *existing_df.columns
    ) == values(existing_df)
    assert values(loaded_df.filter("season_id = 1"), "id", "goals") == [(5001, 1)]


def test_multi_batch_load_preserves_null_and_duplicate_keys_and_hides_uncommitted_batches(
    spark, warehouse
):
    existing_rows = [
        {"id": 1, "tla": "A"},
        {"id": 1, "tla": "B"},
        {"id": 2},
        {"tla": "C", "name": "c"},
    ]
    table = warehouse.raw(RAW_TEAMS)
    table.overwrite(make_df(spark, RAW_TEAMS, existing_rows))
    fetched = [
        make_response(
            "teams",
            [{"id": n, "tla": "late", "name": "late"} for n in (1, 3, 4)],
            day=3,
        ),
        make_response("teams", [], day=2),
        make_response("teams", [{"id": n, "tla": "next"} for n in (1, 2, 3)], day=1),
        make_response("teams", [{"id": 4, "tla": "rejected"}, {"id": None}]),
        make_response(
            "teams", [{"id": 3}, {"id": 3, "tla": "again"}, {"id": 2, "name": "b"}]
        ),
    ]
    interrupted_loader = Loader(
        warehouse, [RAW_TEAMS], stop=lambda batch, _: batch == "3"
    )
    with pytest.raises(LoadStopped):
        load_in_turn(interrupted_loader, range(4), *fetched)
    expected_after_stop = [(None, "C"), (1, "A"), (1, "B"), (2, None), (3, None)]
    assert values(table.read(), "id", "tla") == expected_after_stop
    assert values(table.read().filter("name IS NOT NULL"), "id") == [(None,)]

    load_in_turn(Loader(warehouse, [RAW_TEAMS]), range(4), *fetched)
    assert values(table.read(), "id", "tla") == [*expected_after_stop, (4, "late")]
    assert values(table.read().filter("name = 'late'"), "id") == [
        (1,),
        (1,),
        (3,),
        (4,),
    ]


def test_initial_load_scans_documents_once_per_table(spark, warehouse):
    fetched = [
        make_response(endpoint, [{"id": 1, "table": [{"points": 3}]}])
        for endpoint in ENDPOINTS
    ]
    scanned_row_count = count_scanned_rows(
        spark, Loader(warehouse).load, responses(spark, *fetched).coalesce(1)
    )
    assert scanned_row_count == len(fetched) * len(RAW_TABLES)
    assert [warehouse.raw(schema).read().count() for schema in RAW_TABLES] == [
        1,
        1,
        1,
        1,
        4,
    ]


def test_reports_counts_per_batch_with_null_fields_and_empty_batches(warehouse):
    duplicate_response = make_response("teams", [{"id": 1}, {"id": 1}], code=None)
    fetched = [
        duplicate_response,
        duplicate_response,
        duplicate_response | {"body": None},
        duplicate_response | {"endpoint": None},
    ]
    fetched.append(make_response("scorers", [], day=2))
    loader = Loader(warehouse, [EXTRACTION_LOG])
    assert load_in_turn(loader, [0, 1]) == [LoadReport(0, 0, 0)] * 2
    assert load_in_turn(loader, range(3), *fetched) == [
        LoadReport(documents=3, rejected=1, records=4),
        LoadReport(documents=0, rejected=0, records=0),
        LoadReport(documents=1, rejected=0, records=0),
    ]


def test_reports_exclude_documents_outside_requested_batches(warehouse):
    loader = Loader(warehouse, [EXTRACTION_LOG])
    unmatched_response = make_response("teams", [{"id": 2}], day=3)
    assert load_in_turn(loader, [0], unmatched_response) == [LoadReport(0, 0, 0)]
    assert load_in_turn(loader, [], unmatched_response) == []


def test_setup_preserves_existing_tables_and_quarantines_overlong_values(
    spark, warehouse
):
    teams = [{"id": 1, "tla": "🦅" * 10}, {"id": 2, "tla": "x" * 11}]
    setup.create_raw_tables(warehouse, {"raw_teams": make_df(spark, RAW_TEAMS, teams)})
    setup.create_raw_tables(
        warehouse, {"raw_teams": make_df(spark, RAW_TEAMS, [{"id": 3}])}
    )
    assert values(warehouse.raw(RAW_TEAMS).read(), "id") == [(1,)]
    assert values(quarantine_table(warehouse, RAW_TEAMS).read(), "id") == [(2,)]
    assert warehouse.table("raw_matches").columns == RAW_MATCHES.columns
