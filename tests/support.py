"""Helpers for building small test tables and API responses and for comparing results."""

import json
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from matchlake.queries.catalog import read_sql
from matchlake.schemas import (
    API_SNAPSHOTS,
    MATCH_FEED,
    RAW_TABLES,
    SEASON_PLACES,
    TEAM_FEED,
)

INPUT_TABLES = (*RAW_TABLES, API_SNAPSHOTS, MATCH_FEED, TEAM_FEED, SEASON_PLACES)
FIRST_FETCHED_AT = datetime(2026, 6, 1, 7)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    columns = [(field.name, _ARROW_TYPES[field.type]) for field in schema.fields]
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.ddl)


def write_tables(data_dir, **rows_by_table):
    """Write every input table as Parquet. Omitted tables are written empty."""
    for schema in INPUT_TABLES:
        table = make_arrow_table(schema, rows_by_table.get(schema.name, []))
        pq.write_table(table, f"{data_dir}/{schema.name}.parquet")
    return str(data_dir)


def read_rows(data_dir, schema):
    return pq.read_table(f"{data_dir}/{schema.name}.parquet").to_pylist()


def make_response(endpoint, content, day=0, code="WC", season=1):
    """Build an API response row. A list is wrapped in a JSON body; a string is used verbatim."""
    if not isinstance(content, str):
        content = json.dumps({"season": {"id": season}, endpoint: content}, indent=2)
    fetched_at = FIRST_FETCHED_AT + timedelta(days=day)
    return dict(
        competition_code=code, endpoint=endpoint, fetched_at=fetched_at, body=content
    )


def responses(spark, *rows):
    rows_with_ids = (
        {"snapshot_id": snapshot_id, **row}
        for snapshot_id, row in enumerate(rows, start=1)
    )
    return make_df(spark, API_SNAPSHOTS, rows_with_ids)


def make_finished_match(match_id, home, away, home_score, away_score, **columns):
    """Build a raw row for a finished match, deriving the winner from the score."""
    winning_side = "HOME_TEAM" if home_score > away_score else "AWAY_TEAM"
    return {
        "id": match_id,
        "competition_code": "WC",
        "season_id": 1,
        "stage": "REGULAR_SEASON",
        "status": "FINISHED",
        "home_team_id": home,
        "away_team_id": away,
        "home_score": home_score,
        "away_score": away_score,
        "winner": "DRAW" if home_score == away_score else winning_side,
        **columns,
    }


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    tuples = map(tuple, df.select(*columns or "*").collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def failing_writes(table, times=None):
    """Fail the first ``times`` writes to a warehouse table (all if None). Yield the failed paths."""
    original_write = DataFrameWriter.parquet
    failed_paths = []

    def write_or_fail(writer, path, **options):
        if f"/{table}/" in path and len(failed_paths) != times:
            failed_paths.append(path)
            raise OSError("storage outage made up for the test")
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail):
        yield failed_paths


def measure_shuffle_bytes(spark, job, *args):
    """Run a job in a local session and return the total size of its shuffle files in bytes."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job(*args)
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )


def count_scanned_rows(spark, job, *args):
    """Run a job in a local session and return the number of rows read by its tasks."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    counter = (
        metrics.getSourcesByName("executor")
        .head()
        .metricRegistry()
        .counter("recordsRead")
    )
    count_before = counter.getCount()
    job(*args)
    return counter.getCount() - count_before


def assert_matches_sql(actual, query_name, data_dir, ignored=()):
    """Assert that an Arrow table has the same columns, types and rows as the named SQL in DuckDB."""
    with duckdb.connect() as connection:
        for schema in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{schema.name}.parquet").create_view(
                schema.name
            )
        expected = (
            connection.sql(read_sql(query_name))
            .to_arrow_table()
            .drop_columns(list(ignored))
        )
    actual = actual.drop_columns(list(ignored))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _normalize_for_comparison(actual)
    expected_rows = _normalize_for_comparison(expected)
    assert actual_rows - expected_rows == expected_rows - actual_rows == Counter()


def _normalize_for_comparison(table):
    """Return a multiset of rows, ignoring payload key order and free text after an error's reason."""

    def normalize_value(column, value):
        if column == "raw_payload":
            with suppress(TypeError, ValueError):
                return json.dumps(json.loads(value), sort_keys=True)
        return value.split(":")[0] if column == "error_message" and value else value

    return Counter(
        tuple(normalize_value(*item) for item in row.items())
        for row in table.to_pylist()
    )
