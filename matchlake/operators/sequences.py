"""Ordered window functions that stay parallel on skewed keys.

A standard window sends all rows of a key to one task. ``Sequences`` first estimates the largest
group and uses standard windows if it fits in a task. Otherwise it splits large groups into blocks
at sampled range boundaries, evaluates each window per block, and propagates state between blocks
through one summary row each. Results are exact either way: sampling only picks the boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.operators.groups import estimate_max_group_size, max_group_rows
from matchlake.operators.joins import join_aggregate, join_null_safe
from matchlake.sources.scratch import materialize

_SAMPLES_PER_BLOCK = 16
# Caps the size of the broadcast boundaries. Blocks exceed the row limit if needed to stay under it.
_MAX_BLOCKS = 50_000

_BLOCK, _IS_CUT = "_block", "_is_cut"
_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


class WindowMeasure(ABC):
    """A window function that can be computed block by block."""

    backward = False

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the row's partial result, computed over its own block only."""

    @abstractmethod
    def summary(self, partial: Column, sort_key: Column) -> Column:
        """Return the aggregate that a block propagates to other blocks."""

    @abstractmethod
    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return a block's carry-in value, computed from the summaries of preceding blocks."""

    @abstractmethod
    def combined(self, partial: Column, carry_in: Column) -> Column:
        """Return the row's result over its whole group. ``carry_in`` is null in the first block."""


class Lag(WindowMeasure):
    """A struct of ``columns`` from the previous row; null on a group's first row."""

    def __init__(self, *columns: str) -> None:
        self.row = expr(struct_of(columns))

    def within(self, window: WindowSpec) -> Column:
        return lag(self.row).over(window)

    def summary(self, partial: Column, sort_key: Column) -> Column:
        return max_by(self.row, sort_key)

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return lag(summary).over(block_window)

    def combined(self, partial: Column, carry_in: Column) -> Column:
        return coalesce(partial, carry_in)


class Lead(Lag):
    """A struct of ``columns`` from the next row; null on a group's last row."""

    def within(self, window: WindowSpec) -> Column:
        return lead(self.row).over(window)

    def summary(self, partial: Column, sort_key: Column) -> Column:
        return min_by(self.row, sort_key)

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return lead(summary).over(block_window)


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null expression, including the current row."""

    def __init__(self, value: str) -> None:
        self.value = expr(value)

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_THROUGH_CURRENT_ROW))

    def summary(self, partial: Column, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(block_window.rowsBetween(*_BEFORE_CURRENT_ROW))

    def combined(self, partial: Column, carry_in: Column) -> Column:
        return partial + zeroifnull(carry_in)


class NearestNonNull(WindowMeasure):
    """Forward-fill nulls with the last non-null value, or backfill with the next if ``backward``."""

    def __init__(self, value: str, backward: bool = False) -> None:
        self.value = expr(value)
        self.backward = backward

    def within(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            window.rowsBetween(*_THROUGH_CURRENT_ROW)
        )

    def summary(self, partial: Column, sort_key: Column) -> Column:
        agg_func = min_by if self.backward else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            block_window.rowsBetween(*_BEFORE_CURRENT_ROW)
        )

    def combined(self, partial: Column, carry_in: Column) -> Column:
        return coalesce(partial, carry_in)


class TrailingValues(WindowMeasure):
    """An array of a non-null expression over the last ``length`` rows, including the current row."""

    def __init__(self, value: str, length: int) -> None:
        if not 1 <= length <= _SAMPLES_PER_BLOCK:
            raise ValueError(
                f"length must be 1 to {_SAMPLES_PER_BLOCK}, the least size of a block"
            )
        self.value = expr(value)
        self.length = length

    def within(self, window: WindowSpec) -> Column:
        return collect_list(self.value).over(window.rowsBetween(1 - self.length, 0))

    def summary(self, partial: Column, sort_key: Column) -> Column:
        return max_by(partial, sort_key)

    def carried(self, summary: Column, block_window: WindowSpec) -> Column:
        return lag(summary).over(block_window)

    def combined(self, partial: Column, carry_in: Column) -> Column:
        return coalesce(
            F.slice(concat(carry_in, partial), -self.length, self.length), partial
        )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted ascending by ``order``; null keys group together."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_group_size: int | None = None,
        limit: int | None = None,
    ) -> Sequences:
        """Prepare ``df`` for windowing. ``order`` must uniquely identify a row within its group.

        ``max_group_size`` is an upper bound on the rows per key, for callers that can get one more
        cheaply than by evaluating ``df``. ``limit`` overrides ``max_group_rows`` for wide rows.
        """
        limit = limit or max_group_rows(df.sparkSession)
        if max_group_size is None:
            max_group_size = estimate_max_group_size(df, keys, limit)
        if max_group_size <= limit:
            return cls(df, keys, order, is_split=False)
        return cls(
            _with_blocks(materialize(df), keys, order, limit),
            keys,
            order,
            is_split=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK, _IS_CUT)

    def measure(self, **measures: WindowMeasure) -> Sequences:
        """Add one new column per measure. Chained calls share one shuffle."""
        partition_keys = [*self.keys, _BLOCK] if self.is_split else self.keys
        df = self._rows.withColumns(
            {
                name: m.within(_build_window_spec(partition_keys, self.order, m))
                for name, m in measures.items()
            }
        )
        return replace(
            self, _rows=self._carry_over(df, measures) if self.is_split else df
        )

    def number_runs(
        self,
        columns: Sequence[str],
        output_column: str,
        **extra_measures: WindowMeasure,
    ) -> Sequences:
        """Number each group's runs of consecutive rows with equal ``columns``, starting at 1.

        Any ``extra_measures`` are computed in the same pass.
        """
        is_run_start = f"CAST(NOT (_before <=> {struct_of(columns)}) AS int)"
        lagged = self.measure(_before=Lag(*columns), **extra_measures)
        runs = lagged.measure(**{output_column: RunningSum(is_run_start)})
        return replace(runs, _rows=runs._rows.drop("_before"))

    def _carry_over(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        block_key = [*self.keys, _BLOCK]
        sort_key = struct(*self.order)
        summaries = (
            df.filter(_IS_CUT)
            .groupBy(block_key)
            .agg(
                *(
                    m.summary(col(name), sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        carry_columns = [
            m.carried(col(name), _build_window_spec(self.keys, [_BLOCK], m)).alias(name)
            for name, m in measures.items()
        ]
        carry_df = summaries.select(
            *block_key, struct(*carry_columns).alias("_carried")
        )
        combined = {
            name: m.combined(col(name), col(f"_carried.{name}"))
            for name, m in measures.items()
        }
        return (
            join_aggregate(df, carry_df, block_key, "left")
            .withColumns(combined)
            .drop("_carried")
        )


def _build_window_spec(
    partition_keys: Sequence[str], order: Sequence[str], measure: WindowMeasure
) -> WindowSpec:
    sort_columns = [desc(column) for column in order] if measure.backward else order
    return Window.partitionBy(*partition_keys).orderBy(*sort_columns)


def _with_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Add a flag for whether the row's group is split, and a block index that increases with ``order``."""
    block_size = max(limit, df.count() // _MAX_BLOCKS, _SAMPLES_PER_BLOCK)
    sort_key = struct_of(order)
    boundaries = materialize(
        df.select(*keys, *named_exprs(_place=sort_key))
        .sample(_SAMPLES_PER_BLOCK / block_size, seed=0)
        .withColumn(
            "_nth", row_number().over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .filter(f"_nth % {_SAMPLES_PER_BLOCK} = 0")
        .groupBy(*keys)
        .agg(*named_exprs(_cuts="sort_array(collect_list(_place))"))
    )
    max_boundaries = boundaries.selectExpr("zeroifnull(max(size(_cuts)))").first()[0]
    blocks = join_null_safe(df, broadcast(boundaries), keys, "left").select(
        "*", *named_exprs(**{_IS_CUT: "_cuts IS NOT NULL", _BLOCK: "0"})
    )
    # Binary search for the number of boundaries before the row, unrolled to allow code generation.
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = f"get(_cuts, {_BLOCK} + {(1 << bit) - 1}) < {sort_key}"
        blocks = blocks.withColumn(
            _BLOCK, expr(f"{_BLOCK} + if({is_past_boundary}, {1 << bit}, 0)")
        )
    return blocks.drop("_cuts")
