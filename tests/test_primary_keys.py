"""Tests for primary key enforcement when importing existing rows and exports into raw tables."""

import pytest

from matchlake.plans.primary_keys import insert_export, quarantine_table
from matchlake.plans.setup import create_raw_tables
from matchlake.schemas import RAW_TEAMS
from tests.support import failing_writes, make_df, values

TEAMS = [{"id": 1}, {"id": 2}, {"id": 2}, {"id": None}, {"id": 3, "tla": "ELEVEN_LONG"}]


def test_initial_import_quarantines_null_and_duplicate_ids(spark, warehouse):
    create_raw_tables(warehouse, {"raw_teams": make_df(spark, RAW_TEAMS, TEAMS)})
    assert values(warehouse.raw(RAW_TEAMS).read(), "id") == [(1,)]
    expected_quarantined = [
        (None, "null_id"),
        (2, "repeated_id"),
        (2, "repeated_id"),
        (3, "too_long"),
    ]
    assert (
        values(quarantine_table(warehouse, RAW_TEAMS).read(), "id", "reason")
        == expected_quarantined
    )


def test_insert_export_preserves_existing_rows_on_failure_and_rerun(spark, warehouse):
    table = warehouse.raw(RAW_TEAMS)
    table.overwrite(make_df(spark, RAW_TEAMS, [{"id": 1, "name": "stored"}]))
    export_df = make_df(spark, RAW_TEAMS, [*TEAMS, {"id": 4, "name": "new"}])
    with failing_writes("raw_teams"), pytest.raises(OSError):
        insert_export(warehouse, RAW_TEAMS, export_df)
    assert values(table.read(), "id", "name") == [(1, "stored")]

    for expected_outcome in ("taken", "stored_id"):
        report_df = insert_export(warehouse, RAW_TEAMS, export_df).filter(
            "id IN (1, 4)"
        )
        assert values(report_df, "id", "outcome") == [
            (1, "stored_id"),
            (4, expected_outcome),
        ]
        assert values(table.read(), "id", "name") == [(1, "stored"), (4, "new")]
