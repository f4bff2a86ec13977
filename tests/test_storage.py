from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from matchlake.sources.scratch import Scratch, materialize, shared_folder
from matchlake.sources.warehouse import Warehouse
from tests.support import count_scanned_rows, values

SCHEMA = "key int, text string"


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def list_write_types(warehouse, table_name):
    return [
        folder.name.split("-")[1]
        for folder in sorted(Path(warehouse.root, table_name).iterdir())
    ]


def test_unwritten_table_is_empty_or_returns_initial_rows(spark, warehouse):
    assert warehouse.table("plain", SCHEMA).read().dtypes == [
        ("key", "int"),
        ("text", "string"),
    ]
    seeded_table = Warehouse(
        spark, warehouse.root, {"log": rows(spark, (1, "a"))}
    ).table("log", SCHEMA)
    assert values(seeded_table.read()) == [(1, "a")]
    seeded_table.append(rows(spark, (2, "b")))
    seeded_table.append(rows(spark, (3, "c")))
    assert values(warehouse.table("log").read()) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(FileNotFoundError):
        warehouse.table("unknown").read()


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("things", SCHEMA)
    table.overwrite(rows(spark, (1, "a")))
    failing_df = spark.range(80).selectExpr(
        "int(id) key", "if(id = 79, raise_error('x'), 'b') text"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(failing_df, "second")
    assert values(table.read()) == [(1, "a")]
    table.overwrite(rows(spark, (2, "b")), "second")
    assert values(table.read()) == [(2, "b")]


def test_batch_writes_are_idempotent_and_reads_are_snapshot_isolated(spark, warehouse):
    table = warehouse.table("things", SCHEMA)
    for _ in range(2):
        table.append(rows(spark, (1, "a")), "day 1/2: [é*]")
    snapshot_df = table.read()
    table.overwrite(rows(spark))
    assert values(snapshot_df) == [(1, "a")]
    assert table.read().isEmpty()


def test_small_changes_do_not_rewrite_a_large_table(spark, warehouse):
    table = warehouse.table("things", SCHEMA, ["key"])
    bulk_df = spark.range(10, 5000).selectExpr(
        "int(id) AS key", "sha(string(id)) AS text"
    )
    table.replace(
        bulk_df.union(rows(spark, (None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a")))
    )
    table.replace(
        rows(spark, (None, "x"), (1, "x")), cleared=rows(spark, (2, None), (3, None))
    )
    table.replace(
        rows(spark, (1, "y"), (1, "y"), (3, "y")), cleared=rows(spark, (1, None))
    )
    expected = [(None, "x"), (1, "y"), (1, "y"), (3, "y")]
    assert values(table.read().filter("length(text) = 1")) == expected
    assert list_write_types(warehouse, "things") == ["whole", "changed", "changed"]

    for _ in range(2):
        table.replace(bulk_df)
    assert list_write_types(warehouse, "things")[3:] == ["changed", "whole"]
    assert values(table.read()) == [*expected, *values(bulk_df)]
    assert len(table.superseded_folders()) == 4


@pytest.mark.usefixtures("small_buckets")
def test_single_key_update_reads_and_writes_only_its_bucket(spark, warehouse):
    table = warehouse.table("things", SCHEMA, ["key"])
    table.replace(
        spark.range(500).selectExpr("int(id) AS key", "sha(string(id)) AS text")
    )
    table.replace(rows(spark, (None, "dealt into buckets")))
    existing_files = set(table.read().inputFiles())
    table.replace(rows(spark, (7, "x")))
    table.replace(rows(spark))
    [new_file] = set(table.read().inputFiles()) - existing_files

    pruned_df = table.read(near=spark.sql("SELECT 7L AS key"))
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        Path(new_file).parent.name
    }
    assert len({Path(file).parent.name for file in existing_files}) > 8
    assert values(pruned_df.filter("key = 7")) == [(7, "x")]
    assert values(spark.newSession().sql(table.as_sql())) == values(table.read())
    assert table.read().count() == 501


def test_compaction_preserves_columns_missing_from_writer_schema(spark, warehouse):
    wide_table = warehouse.table("log", f"{SCHEMA}, note string")
    wide_table.append(spark.sql("SELECT 1 AS key, 'a' AS text, 'kept' AS note"))
    with mock.patch("matchlake.sources.warehouse._MAX_LIVE_VERSIONS", 1):
        warehouse.table("log", SCHEMA).append(rows(spark, (2, "b")))
    assert list_write_types(warehouse, "log") == ["whole", "whole"]
    assert values(wide_table.read()) == [(1, "a", "kept"), (2, "b", None)]


def test_high_water_mark_scans_only_latest_version_for_increasing_values(
    spark, warehouse
):
    table = warehouse.table("log", SCHEMA)
    table.append(spark.range(5000).selectExpr("int(id) AS key", "'' AS text"))
    table.append(rows(spark, (5000, "")))
    assert count_scanned_rows(spark, table.high_water_mark, "key") == 1
    assert table.high_water_mark("key") == 5000


def test_high_water_mark_handles_null_negative_and_decreasing_values(spark, warehouse):
    table = warehouse.table("log", SCHEMA)
    for keys, expected in [
        ([], 0),
        ([None], 0),
        ([-5], -5),
        ([0], 0),
        ([-1], 0),
        ([9], 9),
        ([], 9),
    ]:
        table.append(rows(spark, *((key, "") for key in keys)))
        assert table.high_water_mark("key") == expected


@pytest.mark.parametrize("keys, mark", [([], 0), ([None], 0), ([None, 3, 3], 3)])
def test_take_over_writes_initial_rows_once_and_returns_high_water_mark(
    spark, warehouse, keys, mark
):
    pairs = [(key, None) for key in keys]
    table = Warehouse(spark, warehouse.root, {"log": rows(spark, *pairs)}).table(
        "log", SCHEMA
    )
    assert [table.take_over("key") for _ in range(2)] == [mark, mark]
    assert list_write_types(warehouse, "log") == ["whole"]
    assert values(warehouse.table("log").read()) == pairs


def test_declared_types_are_enforced(spark, warehouse):
    with pytest.raises(Exception, match="INVALID_COLUMN_OR_FIELD_DATA_TYPE"):
        warehouse.table("things", SCHEMA).overwrite(
            spark.sql("SELECT 'one' AS key, '' AS text")
        )


def test_scratch_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(5)).count() == 5
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
