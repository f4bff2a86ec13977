"""Keyed upserts with mutable and immutable columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from matchlake.functions.expressions import first_by, last_by, named_exprs, struct_of
from matchlake.operators.joins import split_by_bloom_filter
from matchlake.sources.scratch import Scratch
from matchlake.sources.warehouse import Table

# Optional table columns holding the sort keys of the earliest and latest rows merged so far.
FIRST_SEEN, LAST_SEEN = "first_seen", "last_seen"


@contextmanager
def upserted_rows(
    table: Table,
    batch: DataFrame,
    mutable: Sequence[str],
    order: Sequence[str],
    is_staged: bool = False,
    settled: DataFrame | None = None,
    whole: bool = False,
) -> Iterator[DataFrame]:
    """Yield the result of upserting ``batch`` into ``table`` in ``order``, valid only in this context.

    The result has one row per batch key, with the table's columns and a ``previous`` struct of the
    existing row, null for an insert. ``mutable`` columns take the batch's latest value, even if null;
    the others keep their first value. Columns missing from the batch keep their existing values.

    If the table has ``first_seen`` and ``last_seen`` columns, batches may arrive out of order: a late
    row never overwrites newer mutable values, but supplies the immutable ones if it is the earliest
    so far. Existing rows with nulls in those columns are treated as older than any batch row.

    The batch is reduced to one row per key before the shuffle, so hot keys cause no skew. It is
    read once unless ``is_staged`` is set, in which case rereading is cheaper than materializing it.
    Only the table buckets for the batch's keys and the required columns are read, and rows with
    other keys are filtered out before the shuffle.

    If ``settled`` rows from ``resolve_immutable_values`` are given, the table is not read and they
    are used as the existing rows, including in ``previous``. If ``whole`` is set instead, the result
    also includes the existing rows not matched by the batch, so that it can overwrite the table.
    """
    [key] = table.key
    value_columns = [c for c in table.columns if c not in (key, FIRST_SEEN, LAST_SEEN)]
    updatable = [c for c in value_columns if c in batch.columns and c in mutable]
    immutable = [
        c
        for c in value_columns
        if c in batch.columns and c not in mutable and settled is None
    ]
    sort_key = f"{struct_of(order)} AS place"
    deduplicated = batch.groupBy(key).agg(
        *named_exprs(
            oldest=first_by([sort_key, *immutable], order),
            newest=last_by([sort_key, *updatable], order),
        )
    )

    is_in_batch = "newest IS NOT NULL" if whole else "true"
    is_earliest, is_latest = f"{is_in_batch} AND previous.{key} IS NULL", is_in_batch
    if FIRST_SEEN in table.columns:
        is_earliest += f" OR oldest.place < previous.{FIRST_SEEN}"
        is_latest = f"coalesce(newest.place >= previous.{LAST_SEEN}, {is_in_batch})"
    merge_exprs = {
        FIRST_SEEN: f"if({is_earliest}, oldest.place, previous.{FIRST_SEEN})",
        LAST_SEEN: f"if({is_latest}, newest.place, previous.{LAST_SEEN})",
        key: key,
        **{c: f"if({is_earliest}, oldest.{c}, previous.{c})" for c in immutable},
        **{c: f"if({is_latest}, newest.{c}, previous.{c})" for c in updatable},
    }
    with Scratch(batch.sparkSession) as scratch:
        if not is_staged:
            batch = deduplicated = scratch.materialize(deduplicated)
        # Force a sort-merge join: `settled` compresses so well that Spark would broadcast it even when large.
        existing = table.candidates(batch) if settled is None else settled.hint("merge")
        previous_rows = existing.select(
            key, *named_exprs(previous=struct_of(table.columns))
        )
        merged = deduplicated.join(
            previous_rows, key, "full" if whole else "left"
        ).select(
            *named_exprs(
                **{c: merge_exprs.get(c, f"previous.{c}") for c in table.columns}
            ),
            "previous",
        )
        if whole:
            _, unmatched = split_by_bloom_filter(table.read(), batch, table.key)
            merged = unmatched.unionByName(merged, allowMissingColumns=True)
        yield merged


def resolve_immutable_values(
    table: Table, batches: DataFrame, mutable: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Resolve each key's immutable values for batches of full rows to be upserted in ``turn`` order.

    An immutable column keeps its value in ``table``, or else its first value in the batches, no
    matter how many batches have been applied, so one lookup covers them all. The result has the
    table's columns, with ``mutable`` ones set to null, and the ``turns`` that contain the key. Not
    valid for a table with ``first_seen``, where a later batch may contain an older row.
    """
    [key] = table.key
    immutable = [c for c in table.columns if c not in mutable]
    earliest_rows = batches.groupBy(key).agg(
        *named_exprs(
            oldest=first_by(immutable, ["turn", *order]), turns="collect_set(turn)"
        )
    )
    previous_rows = table.candidates(batches).select(
        key, *named_exprs(previous=struct_of(immutable))
    )
    null_exprs = {
        c: f"CAST(NULL AS {dtype})" for c, dtype in batches.dtypes if c in mutable
    }
    return (
        earliest_rows.join(previous_rows, key, "left")
        .select("turns", *named_exprs(settled="coalesce(previous, oldest)"))
        .select("settled.*", *named_exprs(**null_exprs), "turns")
    )
