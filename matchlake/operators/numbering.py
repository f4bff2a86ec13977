"""Distributed row numbering and ranking without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.operators.groups import max_group_rows
from matchlake.operators.sequences import NearestNonNull, Lag, RunningSum, Sequences
from matchlake.sources.scratch import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_column: str,
    after: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in ``order``, starting at ``after + 1``.

    Rows are range-partitioned and checkpointed, then each partition is offset by the total size of
    the preceding ones, so only one count per partition is collected. If ``at_most``, an upper bound
    on the row count, is within ``max_group_rows``, a single partition is used instead.
    """
    if at_most is not None and at_most <= max_group_rows(df.sparkSession):
        sorted_df = df.repartition(1).sortWithinPartitions(*order)
        return sorted_df.withColumn(
            output_column, expr(f"{after + 1}L + monotonically_increasing_id()")
        )
    indexed_df = checkpoint(
        df.orderBy(*order).select(
            "*",
            *named_exprs(
                _partition="spark_partition_id()",
                _place=f"monotonically_increasing_id() % {1 << _ROW_BITS}",
            ),
        )
    )
    sizes = dict(indexed_df.groupBy("_partition").count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=after + 1)
    )
    row_number = expr(f"array({offsets})[_partition] + _place")
    return indexed_df.withColumn(output_column, row_number).drop("_partition", "_place")


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    scores: Sequence[str],
    output_column: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add ``output_column`` with each row's rank within ``keys``, by descending ``scores``.

    Equivalent to SQL's ``rank()``, but very large groups are ranked across multiple tasks.
    ``max_group_size`` is an upper bound on the rows per key, if one is known.
    """
    negated = {f"_minus_{score}": f"-{score}" for score in scores}
    rank_start_expr = f"if(_ahead <=> {struct_of(scores)}, NULL, CAST(_place AS int))"
    return (
        Sequences.of(
            df.select("*", *named_exprs(**negated)),
            keys,
            [*negated, id_column],
            max_group_size,
        )
        .measure(_place=RunningSum("1"), _ahead=Lag(*scores))
        .measure(**{output_column: NearestNonNull(rank_start_expr)})
        .rows.drop("_place", "_ahead", *negated)
    )
