"""Schema-agnostic helpers for adding columns to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)

from matchlake.llm.tasks.arrays import iter_chunk_slices
from matchlake.llm.tasks.text import TextBatch


def apply_text_udf(func: Callable[[TextBatch], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as a scalar Arrow UDF, in size-bounded chunks of whole texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(TextBatch.of(texts[chunk])) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(text_bytes())


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def row_digest() -> Column:
    """Hash ``doc_id`` and ``text`` into a 128-bit key that tolerates null or duplicate ids."""
    id_prefix = concat_ws("", col("doc_id").cast("string"), lit(":")).cast("binary")
    return unhex(substring(sha2(concat(id_prefix, text_bytes()), 256), 1, 32))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if referenced repeatedly."""
    return transform(array(value), func)[0]


def add_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name.

    Uses a generator expression so that downstream filters do not recompute the struct.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` on ``join_key``; unmatched rows get nulls."""
    value_cols = [name for name in lookup_df.columns if name != lookup_key]
    aliases = {name: unique_column_name(df, name) for name in lookup_df.columns}
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        join_key == col(aliases[lookup_key]),
        "left",
    )
    return joined_df.select(
        *columns_except(df, value_cols),
        *(col(aliases[name]).alias(name) for name in value_cols),
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns not in ``names``, quoted to handle special characters."""
    excluded_names = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [col(f"`{name}`") for name in escaped_names]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}").lower() in existing_names:
        pass
    return name
