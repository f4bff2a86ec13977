"""End-to-end tests for the CLI. The malformed response body is synthetic."""

from matchlake.cli import main
from matchlake.schemas import EXTRACTION_LOG
from matchlake.sources.archive import DailyArchive
from matchlake.sources.landing import LandingZone
from matchlake.streaming.load_log import LoadRuns
from tests.support import FIRST_FETCHED_AT, make_df, make_response, responses


def test_builds_queries_and_validates_warehouse(spark, tmp_path, capsys):
    responses_path = str(tmp_path / "fetched")
    output_path = str(tmp_path / "result")
    daily_responses = [
        make_response("teams", [{"id": 1, "name": "Aldor"}]),
        make_response("teams", "{", day=1),
    ]
    responses(
        spark, *daily_responses, make_response("teams", [{"id": 2}], day=2)
    ).write.parquet(responses_path)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    landing_args = [*warehouse_args, "--landing", str(tmp_path / "landing")]

    assert main(["setup", *warehouse_args]) == 0
    assert main(["land", *landing_args, responses_path]) == 0
    assert main(["refresh", *landing_args, "--day", "2026-06-01"]) == 0
    query = "SELECT team_name FROM stg_teams JOIN raw_teams ON id = team_id"
    assert main(["sql", *warehouse_args, query, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).first().team_name == "Aldor"

    assert main(["catch-up", *landing_args, "2026-06-02", "2026-06-03"]) == 1
    assert "1 of 1 documents were rejected" in capsys.readouterr().err
    assert main(["publish", *warehouse_args]) == 0
    assert main(["check", *warehouse_args]) == 1
    assert "stg_teams.team_name not_null (1)" in capsys.readouterr().err


def test_named_batch_load_from_archive_is_idempotent(spark, warehouse):
    DailyArchive(warehouse).land(
        responses(spark, make_response("scorers", [], code="CL"))
    )
    command = [
        "load",
        "--warehouse",
        warehouse.root,
        "--archive",
        "--day",
        "2026-06-01",
    ]
    for _ in range(2):
        assert main([*command, "--all", "--batch", "first of June"]) == 0
    assert warehouse.raw(EXTRACTION_LOG).read().count() == 1


def test_replay_builds_new_warehouse_from_landing_zone(spark, warehouse, tmp_path):
    landing_path = str(tmp_path / "landing")
    team_responses = (
        make_response("teams", [{"id": 1, "name": name}], day)
        for day, name in enumerate("AB")
    )
    LandingZone(spark, landing_path).land(responses(spark, *team_responses))
    assert (
        main(["replay", "--warehouse", warehouse.root, "--landing", landing_path]) == 0
    )
    assert spark.table(f"{warehouse.database}.stg_teams").first().team_name == "B"


def test_stream_processes_available_input_files(spark, warehouse, tmp_path):
    input_path = str(tmp_path / "inbox")
    row = {
        "id": 1,
        "competition_code": "WC",
        "status": "error",
        "extracted_at": FIRST_FETCHED_AT,
    }
    make_df(spark, EXTRACTION_LOG, [row]).write.parquet(input_path)
    assert main(["stream", "--warehouse", warehouse.root, "load_runs", input_path]) == 0
    assert LoadRuns(warehouse).read().first().outcome == "failed"


def test_named_query_prints_results(spark, sample_dir, capsys):
    assert main(["query", "cup_team_summary", sample_dir]) == 0
    assert "total_points" in capsys.readouterr().out
