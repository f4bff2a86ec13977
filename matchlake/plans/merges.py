"""Merge typed feed records into the stored matches and teams."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchlake.functions.expressions import named_exprs
from matchlake.operators.upsert import upserted_rows
from matchlake.schemas import MATCH_DETAILS, RAW_MATCHES, RAW_TEAMS
from matchlake.sources.scratch import Scratch, materialize
from matchlake.sources.warehouse import Table, Warehouse

# Feed records have no payload, so merging one flags the stored payload as stale. Loading a
# document writes the row without this column, which clears the flag.
PAYLOAD_OUTDATED = "payload_outdated"

_MATCH_COLUMNS = [field.name for field in MATCH_DETAILS]


def matches_with_outdated_flag(warehouse: Warehouse) -> Table:
    """Return the matches table with an extra ``payload_outdated`` column (true or null)."""
    schema = f"{RAW_MATCHES.ddl}, {PAYLOAD_OUTDATED} boolean"
    return warehouse.table(RAW_MATCHES.name, schema, RAW_MATCHES.key)


def to_raw_rows(feed: DataFrame) -> DataFrame:
    """Rename the columns of a match or team feed to their raw table names."""
    column_mapping = {"match_id": "id", "team_id": "id", "fetched_at": "extracted_at"}
    return feed.withColumnsRenamed(column_mapping)


def prepare_feed_merge(
    table: Table, feed: DataFrame, mutable: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding the upserted rows, each with its ``previous`` state."""
    updates = to_raw_rows(feed).withColumn(PAYLOAD_OUTDATED, lit(True))
    update_cols = [*mutable, "extracted_at", PAYLOAD_OUTDATED]
    return upserted_rows(table, updates, update_cols, ["extracted_at", "feed_id"])


def upsert_matches(
    warehouse: Warehouse, feed: DataFrame, mutable: Sequence[str] = RAW_MATCHES.mutable
) -> DataFrame:
    """Insert new matches, update the ``mutable`` columns of existing ones, and return the table.

    By default only status and result change, so a rescheduled match keeps its original kick-off.
    """
    table = matches_with_outdated_flag(warehouse)
    with prepare_feed_merge(table, feed, mutable) as merged:
        table.replace(merged)
    return warehouse.raw(RAW_MATCHES).read()


def upsert_teams(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert new teams, rename existing ones, and return the table with each team's ``outcome``."""
    table = warehouse.raw(RAW_TEAMS)
    with prepare_feed_merge(table, feed, RAW_TEAMS.mutable) as df:
        merged = materialize(df)
    table.replace(merged)
    outcome = """CASE WHEN previous IS NULL THEN 'inserted'
                      WHEN name <=> previous.name THEN 'confirmed' ELSE 'renamed' END"""
    outcomes = merged.select("id", *named_exprs(outcome=outcome))
    return table.read().join(outcomes, "id", "left").fillna("untouched", ["outcome"])


def merge_match_changes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Merge the feed with all columns mutable and write the net changes to ``match_changes``.

    The changes are written first. If the merge then fails, a rerun produces the same changes.
    """
    table = matches_with_outdated_flag(warehouse)
    with prepare_feed_merge(table, feed, _MATCH_COLUMNS) as df, Scratch(
        table.spark
    ) as scratch:
        merged = scratch.materialize(df)
        changes = _net_changes(merged)
        changes_table = warehouse.table("match_changes", changes.schema)
        changes_table.overwrite(changes)
        table.replace(merged)
    return changes_table.read()


def _net_changes(merged: DataFrame) -> DataFrame:
    changed_cols_sql = ", ".join(
        f"if({c} <=> previous.{c}, NULL, '{c}')" for c in _MATCH_COLUMNS
    )
    return merged.select(
        "id",
        *named_exprs(
            change_type="if(previous IS NULL, 'insert', 'update')",
            changed_columns=f"if(previous IS NULL, NULL, concat_ws(',', {changed_cols_sql}))",
        ),
        *_MATCH_COLUMNS,
        "extracted_at",
    ).filter("NOT (changed_columns <=> '')")
