import random
from unittest import mock

import pytest

from matchlake.operators.joins import split_by_bloom_filter
from matchlake.operators.upsert import upserted_rows
from matchlake.plans import merges
from matchlake.plans.load import Loader
from matchlake.schemas import MATCH_FEED, RAW_MATCHES
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.documents import Ingest
from tests.support import (
    FIRST_FETCHED_AT,
    make_df,
    make_response,
    responses,
    measure_shuffle_bytes,
    values,
)

TARGET_SCHEMA = "id int, frozen string, mutable string, note string"
BATCH_SCHEMA = "id int, place int, frozen string, mutable string"


def test_immutable_columns_keep_first_value_and_mutable_columns_take_latest(
    spark, warehouse
):
    table = warehouse.table("things", TARGET_SCHEMA, ["id"])
    table.overwrite(
        spark.createDataFrame(
            [(1, None, "old", "kept"), (2, "b", "b", None)], TARGET_SCHEMA
        )
    )
    batch = [
        (1, 2, "x", None),
        (1, 1, "y", "y"),
        (3, 4, "late", "new"),
        (3, 3, None, "first"),
    ]
    batch = spark.createDataFrame(batch, BATCH_SCHEMA)
    with upserted_rows(table, batch, ["mutable"], ["place"]) as merged_df:
        assert values(
            merged_df, "id", "frozen", "mutable", "note", "previous.mutable"
        ) == [
            (1, None, None, "kept", "old"),
            (3, None, "new", None, None),
        ]


def test_upsert_with_first_and_last_seen_is_independent_of_batch_order(
    spark, warehouse
):
    tracking_columns = "first_seen struct<place: int>, last_seen struct<place: int>"
    initial_tables = {
        "things": spark.createDataFrame([(0, "stored", "stored", None)], TARGET_SCHEMA)
    }
    table = Warehouse(spark, warehouse.root, initial_tables).table(
        "things", f"{TARGET_SCHEMA}, {tracking_columns}", ["id"]
    )
    rows = [
        (position % 5, position, str(position), str(position)) for position in range(30)
    ]
    random.Random(1).shuffle(rows)
    for batch in (rows[:10], rows[10:20], rows[20:], rows[:10]):
        batch = spark.createDataFrame(batch, BATCH_SCHEMA)
        with upserted_rows(table, batch, ["mutable"], ["place"]) as merged_df:
            table.replace(merged_df)
    expected = [
        (0, "stored", "25"),
        *((key, str(key), str(25 + key)) for key in range(1, 5)),
    ]
    assert values(table.read(), "id", "frozen", "mutable") == expected


def test_full_upsert_result_preserves_bloom_filter_false_positives(spark, warehouse):
    tracking_columns = "first_seen struct<place: int>, last_seen struct<place: int>"
    unmatched_rows = [
        (None, "a", "a", "a"),
        (None, "a", "a", "a"),
        (-1, None, "b", None),
    ]
    duplicate_key_rows = [(1, "c", "old", None), (1, "d", "old", "d")]
    initial_tables = {
        "things": spark.createDataFrame(
            unmatched_rows + duplicate_key_rows, TARGET_SCHEMA
        )
    }
    table = Warehouse(spark, warehouse.root, initial_tables).table(
        "things", f"{TARGET_SCHEMA}, {tracking_columns}", ["id"]
    )
    batch = spark.createDataFrame(
        [(key, 0, "new", None) for key in range(1, 500)], BATCH_SCHEMA
    )
    inserted_rows = [(key, "new", None, None) for key in range(2, 500)]
    expected = [
        *unmatched_rows,
        (1, "c", None, None),
        (1, "d", None, "d"),
        *inserted_rows,
    ]
    for bloom_filter_words in (1, 1 << 20):
        with (
            mock.patch("matchlake.operators.joins._SIEVE_WORDS", bloom_filter_words),
            upserted_rows(
                table, batch, ["mutable"], ["place"], whole=True
            ) as merged_df,
        ):
            assert values(merged_df, "id", "frozen", "mutable", "note") == expected


def make_moved_match_feed(spark, warehouse):
    existing_match = {"id": 1, "stage": "A", "status": "TIMED", "raw_payload": "{}"}
    warehouse.raw(RAW_MATCHES).overwrite(make_df(spark, RAW_MATCHES, [existing_match]))
    feed_row = {
        "feed_id": 1,
        "match_id": 1,
        "fetched_at": FIRST_FETCHED_AT,
        "stage": "B",
    }
    return make_df(spark, MATCH_FEED, [feed_row])


def test_upsert_updates_configured_columns_and_preserves_payload(spark, warehouse):
    merged_df = merges.upsert_matches(
        warehouse, make_moved_match_feed(spark, warehouse), mutable=["stage"]
    )
    assert values(merged_df, "stage", "status", "raw_payload", "extracted_at") == [
        ("B", "TIMED", "{}", FIRST_FETCHED_AT)
    ]


def test_feed_merge_is_idempotent(spark, warehouse):
    feed_df = make_moved_match_feed(spark, warehouse)
    changes_df = merges.merge_match_changes(warehouse, feed_df)
    assert values(changes_df, "change_type", "changed_columns") == [
        ("update", "status,stage")
    ]
    assert merges.merge_match_changes(warehouse, feed_df).isEmpty()


@pytest.mark.parametrize("max_versions", [256, 1], ids=["changes only", "rewrite"])
def test_late_response_does_not_overwrite_newer_result_after_batch_load(
    spark, warehouse, max_versions
):
    def make_response_df(match_id, status, day):
        return responses(
            spark, make_response("matches", [{"id": match_id, "status": status}], day)
        )

    Ingest(warehouse).apply(make_response_df(1, "FINISHED", day=1), "first")
    with mock.patch("matchlake.sources.warehouse._MAX_LIVE_VERSIONS", max_versions):
        Loader(warehouse, [RAW_MATCHES]).load(make_response_df(2, "TIMED", day=1))
    assert len(warehouse.raw(RAW_MATCHES).superseded_folders()) == (max_versions == 1)
    Ingest(warehouse).apply(make_response_df(1, "TIMED", day=0), "late")
    stored_df = warehouse.raw(RAW_MATCHES).read()
    assert values(stored_df, "id", "status") == [(1, "FINISHED"), (2, "TIMED")]


def test_load_does_not_shuffle_target_table_when_broadcast_is_disabled(
    spark, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = ("id", "sha(string(id)) AS stage", "sha2(string(id), 512) AS raw_payload")
    initial_df = materialize(session.range(20_000).selectExpr(*columns))
    loader = Loader(
        Warehouse(session, warehouse.root, {RAW_MATCHES.name: initial_df}),
        [RAW_MATCHES],
    )
    for day, status in enumerate(["TIMED", "LIVE", "FINISHED"]):
        responses_df = responses(
            session, make_response("matches", [{"id": 7, "status": status}], day)
        )
        assert 0 < measure_shuffle_bytes(session, loader.load, responses_df) < 50_000
    loaded_df = loader.table(RAW_MATCHES).read()
    assert values(loaded_df, "id", "stage") == values(initial_df, "id", "stage")
    assert values(loaded_df.filter("status IS NOT NULL"), "id", "status") == [
        (7, "FINISHED")
    ]


@pytest.mark.parametrize(
    "words, most_passed", [(1 << 20, 110), (1, 1000)], ids=["roomy", "full"]
)
def test_bloom_filter_split_preserves_all_rows_and_has_no_false_negatives(
    spark, words, most_passed
):
    df = spark.range(1000).selectExpr("id", "int(nullif(id % 500, 0)) AS key")
    keys_df = spark.range(50).selectExpr("nullif(id, 0) AS key")
    with mock.patch("matchlake.operators.joins._SIEVE_WORDS", words):
        candidate_ids, unmatched_ids = (
            values(split_df, "id")
            for split_df in split_by_bloom_filter(df, keys_df, ["key"])
        )
    assert sorted(candidate_ids + unmatched_ids) == values(df, "id")
    assert set(candidate_ids) >= {(n,) for n in range(1000) if n % 500 < 50}
    assert len(candidate_ids) <= most_passed
