"""Equi-joins for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from matchlake.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words (8 MB). The false positive rate is 0.5% at 3 million keys.
_SIEVE_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: str = "true",
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, plus an optional ``extra_condition``.

    Only the left side's key columns are kept. Spark never lets an adjacent aggregation reuse the
    partitioning of a null-safe join, so adaptive execution can always split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in aliases.items()), extra_condition]
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to an aggregate, avoiding a shuffle of the large side if possible.

    The aggregate is materialized first so that its size is known. Spark broadcasts it if it is
    small, and otherwise shuffles both sides and splits skewed partitions.
    """
    return join_null_safe(df, materialize(aggregate_df), keys, how)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    The keys in ``keys_df``, including nulls, are broadcast as a Bloom filter of bounded size. False
    positives increase with the number of keys, so the first result still needs an exact join.
    """
    word_index, mask = _bloom_filter_position(
        [col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_filter_position([col(key) for key in keys])
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_filter_position(key_columns: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index (from its low hash bits) and three-bit mask (from the high bits)."""
    key_hash = xxhash64(*key_columns)
    one = lit(1).cast("bigint")
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    first, second, third = (
        call_function("shiftleft", one, offset) for offset in bit_offsets
    )
    return pmod(key_hash, lit(_SIEVE_WORDS)), first.bitwiseOR(second).bitwiseOR(third)
