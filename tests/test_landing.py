"""Tests for the landing zone and daily archive. The invalid response bodies are synthetic."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from matchlake.operators.groups import SOLVER_ROWS_SETTING
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import LandingZone, deduplicate_responses
from matchlake.tasks.landing_files import escape, unescape
from tests.support import make_response, responses, values


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture(params=["files", "archive"])
def landing(request, spark, root, warehouse):
    return (
        LandingZone(spark, str(root))
        if request.param == "files"
        else DailyArchive(warehouse)
    )


@settings(database=None)
@given(strategies.text())
def test_escape_produces_reversible_non_hidden_path_segment(text):
    segment = escape(text)
    assert unescape(segment) == text
    assert "/" not in segment and segment[0] not in "._"


def test_bodies_are_landed_byte_for_byte(spark, root):
    fetched = [
        make_response("teams", '{\r\n "é": 1}'),
        make_response("matches", "", day=1, code="../x"),
    ]
    LandingZone(spark, str(root)).land(responses(spark, *fetched))
    assert {
        str(f.relative_to(root)): f.read_bytes() for f in root.rglob("*") if f.is_file()
    } == {
        "WC/2026-06-01/teams.json": '{\r\n "é": 1}'.encode(),
        "%2E.%2Fx/2026-06-02/matches.json": b"",
    }


def test_rerun_overwrites_only_matching_files(spark, landing):
    initial_responses = [
        make_response("teams", "a"),
        make_response("matches", "b"),
        make_response("teams", "c", day=1),
    ]
    landing.land(responses(spark, *initial_responses))
    landing.land(
        responses(
            spark, make_response("teams", "overwritten"), make_response("teams", "")
        )
    )
    assert values(landing.read(), "body") == [("",), ("b",), ("c",)]


def test_filtered_read_skips_missing_competitions_and_dates(spark, landing):
    fetched = (
        make_response("teams", f"{c}{d}", day=d, code=c)
        for c in ("WC", "CL")
        for d in (0, 1)
    )
    landing.land(responses(spark, *fetched))
    days = [date(2026, 6, 2), date(1999, 1, 1)]
    assert values(landing.read(["WC", "none"], days), "body") == [("WC1",)]
    assert values(landing.read(days=days), "body") == [("CL1",), ("WC1",)]
    assert values(landing.read(["CL"]), "body") == [("CL0",), ("CL1",)]
    assert landing.read([], []).isEmpty()


def test_read_ignores_unrelated_files_and_returns_null_body_for_invalid_utf8(
    spark, root
):
    landing_zone = LandingZone(spark, str(root))
    assert landing_zone.read().isEmpty()
    ignored_paths = [
        "notes",
        "WC/old/teams.json",
        "WC/2026-06-01/odds.json",
        "_x/2026-06-01/teams.json",
    ]
    for path in [*ignored_paths, "WC/2026-06-01/teams.json"]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(b"\xff")
    files_df = landing_zone.read().drop("fetched_at")
    assert values(files_df) == [("WC", date(2026, 6, 1), "teams", 1, b"\xff", None)]


def test_read_partition_count_scales_with_total_file_size(spark, root):
    listing_df = spark.range(400).selectExpr(
        "'WC' AS competition_code",
        "date_from_unix_date(int(id)) AS snapshot_date",
        "'teams' AS endpoint",
        "32L * 1024 * 1024 AS size_bytes",
    )
    assert LandingZone(spark, str(root)).open(listing_df).rdd.getNumPartitions() == 100


def test_archive_prunes_reads_and_overwrites_only_affected_partitions(
    spark, warehouse, capsys
):
    archive = DailyArchive(warehouse)
    archive.land(
        responses(spark, *(make_response("teams", "old", day) for day in range(3)))
    )
    original_files = set(archive.read().inputFiles())
    archive.land(responses(spark, make_response("teams", "new", day=1)))
    [new_file] = set(archive.read().inputFiles()) - original_files
    assert "snapshot_date=2026-06-02" in new_file

    second_day_df = archive.read(days=[date(2026, 6, 2)])
    second_day_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("PartitionFilters: [isnotnull(snapshot_date")
        == plan.count("Location:")
        > 0
    )
    assert values(second_day_df, "body") == [("new",)]


def test_archive_splits_large_partition_by_uncompressed_size(spark, warehouse):
    large_partition_rows = [
        make_response("teams", " " * 10_000, code=f"C{n}") for n in range(200)
    ]
    archive = DailyArchive(warehouse)
    with mock.patch("matchlake.sources.warehouse._TASK_BYTES", 250_000, create=True):
        archive.land(
            responses(
                spark, *large_partition_rows, make_response("teams", "small", day=1)
            )
        )
    files = Path(warehouse.root).rglob("*.parquet")
    codes_per_file = [
        pq.ParquetFile(file).read()["competition_code"].to_pylist() for file in files
    ]
    assert len(codes_per_file) == 9 + 1
    assert all(len(codes) <= 40 and codes == sorted(codes) for codes in codes_per_file)
    expected = [
        (row["competition_code"], row["body"]) for row in large_partition_rows
    ] + [("WC", "small")]
    assert values(archive.read(), "competition_code", "body") == sorted(expected)


@pytest.mark.parametrize("reruns", [3, 20], ids=["few reruns", "many reruns"])
def test_deduplicates_large_input_without_sorting_bodies(spark, capsys, reruns):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")
    session.conf.set(SOLVER_ROWS_SETTING, "16")
    initial_responses = (make_response("teams", "old", day) for day in range(3000))
    rerun_responses = (make_response("teams", "new", day) for day in range(reruns))
    deduplicated_df = deduplicate_responses(
        responses(session, *initial_responses, *rerun_responses)
    )
    deduplicated_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert values(deduplicated_df, "body") == [("new",)] * reruns + [("old",)] * (
        3000 - reruns
    )
