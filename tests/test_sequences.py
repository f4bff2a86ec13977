"""Compare skew-aware windows, ranks and row numbers with plain Python reference results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from matchlake.operators.batches import split_by_range
from matchlake.operators.groups import estimate_max_group_size
from matchlake.operators.numbering import number_rows, rank_within
from matchlake.operators.sequences import (
    Lead,
    NearestNonNull,
    Lag,
    RunningSum,
    Sequences,
    TrailingValues,
)
from tests.support import values

SCHEMA = "key string, time int, id int, amount int, rare int"


@pytest.fixture(scope="module")
def rows():
    """Return rows with two hot keys (one null), many low-frequency keys and many tied times."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, str(rng.randrange(80))]),
            rng.choice([None, 5, 5, 5, rng.randrange(9)]),
            row_id,
            rng.randrange(3),
            row_id if rng.random() < 0.02 else None,
        )
        for row_id in rng.sample(range(900), 900)
    ]


def sort_and_group_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1], r[2])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda r: r[0])]


@pytest.mark.usefixtures("any_task_size")
def test_window_functions_match_reference(spark, rows):
    result = Sequences.of(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"]
    ).measure(
        before=Lag("id"),
        after=Lead("id"),
        total=RunningSum("amount"),
        last_rare=NearestNonNull("rare"),
        next_rare=NearestNonNull("rare", backward=True),
        recent=TrailingValues("id", 16),
    )
    expected = []
    for group in sort_and_group_by_key(rows):
        ids, amounts, rare_values = (
            [row[column] for row in group] for column in (2, 3, 4)
        )
        for i, row_id in enumerate(ids):
            last_rare = next((r for r in rare_values[i::-1] if r is not None), None)
            next_rare = next((r for r in rare_values[i:] if r is not None), None)
            adjacent_ids = [None, *ids][i], [*ids, None][i + 1]
            total = sum(amounts[: i + 1])
            recent = ids[: i + 1][-16:]
            expected.append(
                (row_id, *adjacent_ids, total, last_rare, next_rare, recent)
            )
    columns = [
        "id",
        "before.id",
        "after.id",
        "total",
        "last_rare",
        "next_rare",
        "recent",
    ]
    assert values(result.rows, *columns) == sorted(expected)


@pytest.mark.usefixtures("any_task_size")
def test_runs_are_numbered_across_blocks(spark, rows):
    sequences = Sequences.of(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"]
    )
    expected = [
        (row[2], run_number)
        for group in sort_and_group_by_key(rows)
        for run_number, (_, run) in enumerate(
            groupby(group, key=lambda r: r[4]), start=1
        )
        for row in run
    ]
    assert values(sequences.number_runs(["rare"], "run").rows, "id", "run") == sorted(
        expected
    )


def test_hot_key_is_split_across_partitions_even_with_identical_times(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 > 0, -1, id % 1000) key", "0 time", "id"
    )
    assert estimate_max_group_size(skewed_df, ["key"]) == pytest.approx(
        600_000, rel=0.2
    )
    numbered_df = (
        Sequences.of(skewed_df, ["key"], ["time", "id"])
        .measure(place=RunningSum("1"))
        .rows
    )
    hot_key_df = numbered_df.withColumn("task", spark_partition_id()).filter("key = -1")
    num_partitions, max_row_number = hot_key_df.agg(
        count_distinct("task"), F.max("place")
    ).first()
    assert num_partitions > 1
    assert max_row_number == 600_000


@pytest.mark.usefixtures("any_task_size")
def test_ties_share_a_rank(spark, rows):
    ranked_df = rank_within(
        spark.createDataFrame(rows, SCHEMA), ["key"], "id", ["amount"], "rank"
    )
    expected = [
        (row[2], 1 + sum(other[3] > row[3] for other in group))
        for group in sort_and_group_by_key(rows)
        for row in group
    ]
    assert values(ranked_df, "id", "rank") == sorted(expected)


@pytest.mark.parametrize("at_most", [None, 5000])
def test_rows_are_numbered_without_gaps(spark, at_most):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(5000).selectExpr("id * 7 % 5000 AS place")
    numbered_df = number_rows(
        unsorted_df, ["place"], "number", after=2**40, at_most=at_most
    )
    assert values(numbered_df) == [
        (position, 2**40 + 1 + position) for position in range(5000)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 10])
def test_range_batches_contain_every_row_once_in_order(spark, count):
    batches = split_by_range(spark.range(count), "id", 3)
    assert [row_id for batch in batches for (row_id,) in values(batch)] == list(
        range(count)
    )
