"""Test streaming jobs with late and duplicate rows, restarts, and crashes between table writes."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchlake.schemas import (
    ENDPOINTS,
    EXTRACTION_LOG,
    MATCH_FEED,
    RAW_SCORERS,
    RAW_STANDINGS,
    RAW_TEAMS,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import read_raw_tables, read_table
from matchlake.sources.warehouse import Table, Warehouse
from matchlake.streaming.documents import CurrentStandings, Ingest
from matchlake.streaming.load_log import LoadMonitor, LoadRuns
from matchlake.streaming.matches import (
    LiveTotals,
    Scoreboard,
    MatchFeedFacts,
    StatusChanges,
)
from tests.support import (
    FIRST_FETCHED_AT,
    make_arrow_table,
    assert_matches_sql,
    failing_writes,
    make_df,
    make_finished_match,
    read_rows,
    make_response,
    responses,
    count_scanned_rows,
)

# (job class, reference SQL name, table whose write should fail). The job writes that table after or alongside another.
JOBS = [
    (Ingest, "load_matches", "raw_standings"),
    (CurrentStandings, "stream_standings", "current_standings"),
    (Scoreboard, "stream_match_state", "scoreboard_counted"),
    (LiveTotals, "stream_team_summary", "live_totals_matches"),
    (MatchFeedFacts, "stream_match_facts", "sighting_facts"),
    (StatusChanges, "stream_status_changes", "status_changes"),
    (LoadMonitor, "stream_load_monitor", "load_monitor"),
    (LoadRuns, "stream_load_runs", "load_runs"),
]


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize(
    "job_type, sql, fragile_table", JOBS, ids=[job.name for job, *_ in JOBS]
)
def test_job_handles_out_of_order_rows_and_recovers_from_write_failure(
    spark, awkward_dir, tmp_path, job_type, sql, fragile_table
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), read_raw_tables(spark, awkward_dir)
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = read_rows(awkward_dir, job_type.source)
    random.Random(5).shuffle(rows)

    def write_input_file(index):
        pq.write_table(
            make_arrow_table(job_type.source, rows[index::3]),
            input_dir / f"{index}.parquet",
        )

    def run_job():
        job = job_type(warehouse)
        job.start(job.watch(str(input_dir))).awaitTermination()

    write_input_file(0)
    run_job()
    write_input_file(1)
    with failing_writes(fragile_table), pytest.raises(StreamingQueryException):
        run_job()
    write_input_file(2)
    run_job()

    assert_matches_sql(job_type(warehouse).read().toArrow(), sql, awkward_dir)
    if job_type is Ingest:
        assert_matches_sql(
            warehouse.raw(RAW_TEAMS).read().toArrow(), "load_teams", awkward_dir
        )
        surrogate_key_tables = {
            RAW_STANDINGS: "standings",
            RAW_SCORERS: "scorers",
            EXTRACTION_LOG: "audit",
        }
        for schema, name in surrogate_key_tables.items():
            actual = warehouse.raw(schema).read().toArrow()
            assert_matches_sql(actual, f"load_{name}", awkward_dir, ignored=["id"])


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize(
    "job_type", [Scoreboard, LiveTotals, MatchFeedFacts, StatusChanges]
)
def test_small_batch_reads_small_fraction_of_table_files(spark, warehouse, job_type):
    def make_feed_df(feed_ids):
        rows = (
            make_finished_match(n, n, -n, 1, 0, feed_id=n, fetched_at=FIRST_FETCHED_AT)
            | {"match_id": n % 2000, "status": "FINISHED" if n >= 2000 else "TIMED"}
            for n in feed_ids
        )
        return make_df(spark, MATCH_FEED, rows).coalesce(1)

    job = job_type(warehouse)
    original_read = Table.read
    read_fractions = []

    def track_read(table, near=None):
        if all_files := original_read(table).inputFiles():
            read_fractions.append(
                len(original_read(table, near).inputFiles()) / len(all_files)
            )
        return original_read(table, near)

    job.apply(job.prepare(make_feed_df(range(4000))), "history")
    job.apply(job.prepare(make_feed_df([4000])), "dealing into buckets")
    with mock.patch.object(Table, "read", track_read):
        job.apply(job.prepare(make_feed_df([4001])), "small")
    assert read_fractions and max(read_fractions) < 0.25


@pytest.mark.parametrize("endpoint, scans", [("teams", [3, 1]), ("scorers", [2, 0])])
def test_ingest_avoids_redundant_scans_of_target_table_and_log(
    spark, warehouse, endpoint, scans
):
    row_count = 5000
    schemas = (ENDPOINTS[endpoint], EXTRACTION_LOG)
    initial_df = materialize(
        spark.range(row_count).selectExpr("id", "sha(string(id)) AS competition_code")
    )
    seeded_warehouse = Warehouse(
        spark, warehouse.root, {schema.name: initial_df for schema in schemas}
    )
    for day, expected in enumerate(scans):
        responses_df = responses(
            spark, make_response(endpoint, [{"id": row_count + day}], day, season=day)
        )
        assert (
            count_scanned_rows(
                spark, Ingest(seeded_warehouse).apply, responses_df, str(day)
            )
            // row_count
            == expected
        )
    for schema in schemas:
        ids = seeded_warehouse.raw(schema).read().toArrow()["id"].to_pylist()
        assert sorted(ids) == list(range(row_count + 2))


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, awkward_dir, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_conf = spark.conf.getAll
    job = LoadMonitor(warehouse)
    query = job.start(job.watch(str(input_dir)), every="1 second", state_partitions=2)
    try:
        assert spark.conf.getAll == original_conf
        read_table(spark, awkward_dir, EXTRACTION_LOG).write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(job.read().toArrow(), "stream_load_monitor", awkward_dir)
