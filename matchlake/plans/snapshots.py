"""Inspect fetched documents before loading, including the data that a load would discard."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, to_date

from matchlake.functions.expressions import first_by, last_by, named_exprs, struct_of
from matchlake.functions.json_values import json_length, json_string, with_json_tree
from matchlake.operators.documents import flatten, parse_documents, typed_entries
from matchlake.operators.groups import estimate_max_group_size, max_group_rows
from matchlake.operators.sequences import Lag, Sequences
from matchlake.operators.slices import SLICE_KEY, select_latest_valid_documents
from matchlake.schemas import ENDPOINTS, SEASON_KEY, SNAPSHOT_ORDER, TRACKED_COLUMNS
from matchlake.sources.landing import FILE_KEY
from matchlake.tasks import json_paths

# Approximate size of a typical match document, measured in ordinary rows.
_MATCHES_PER_DOCUMENT = 100


def describe_files(files: DataFrame) -> DataFrame:
    """Return each landed file's competition code, list length and whether it is a JSON object."""
    length_cases = " ".join(
        f"WHEN '{name}' THEN {json_length(name)}" for name in ENDPOINTS
    )
    return with_json_tree(files, "body").select(
        *FILE_KEY,
        "is_object",
        *named_exprs(
            body_code=json_string("competition.code"),
            list_length=f"CASE endpoint {length_cases} END",
        ),
    )


def rejected_documents(responses: DataFrame) -> DataFrame:
    """Return the complete documents a load would reject, with the ``reason`` and full ``error``."""
    parsed = parse_documents(
        responses.withColumn("original", col("body")), payloads=False
    )
    return (
        parsed.filter("error IS NOT NULL")
        .withColumnRenamed("original", "body")
        .select(
            *responses.columns,
            *named_exprs(reason="substring_index(error, ':', 1)"),
            "error",
        )
    )


def slice_preview(responses: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Preview how a load would change each slice of the ``stored`` tables, keyed by endpoint."""
    parsed = parse_documents(responses, stored, payloads=False)
    latest_documents = select_latest_valid_documents(
        parsed.drop("error", *stored), SNAPSHOT_ORDER
    ).select(*SLICE_KEY, "snapshot_id", "record_count")
    stored_rows = (
        rows.select(*SEASON_KEY, *named_exprs(endpoint=f"'{endpoint}'"))
        for endpoint, rows in stored.items()
    )
    outcome = """CASE WHEN snapshot_id IS NULL THEN 'kept' WHEN rows_after = 0 THEN 'emptied'
                      WHEN rows_before = 0 THEN 'created' ELSE 'replaced' END"""
    return (
        latest_documents.unionByName(
            reduce(DataFrame.unionByName, stored_rows), allowMissingColumns=True
        )
        .groupBy(*SLICE_KEY)
        .agg(
            *named_exprs(
                snapshot_id="max(snapshot_id)",
                rows_before="count_if(snapshot_id IS NULL)",
                rows_after="coalesce(max(record_count), count(*))",
            )
        )
        .select("*", *named_exprs(outcome=outcome))
    )


def match_differences(responses: DataFrame) -> DataFrame:
    """Return the matches added, changed or removed between consecutive snapshots of a season.

    Documents are paired while each is still one row. Only pairs that differ are exploded.
    """
    responses = responses.filter("endpoint = 'matches'")
    documents = (
        parse_documents(responses, ["matches"], payloads=False)
        .filter("has_list")
        .select(
            *SEASON_KEY,
            *SNAPSHOT_ORDER,
            *named_exprs(listed=typed_entries("matches", ["id", *TRACKED_COLUMNS])),
        )
    )
    document_limit = 1 + max_group_rows(responses.sparkSession) // _MATCHES_PER_DOCUMENT
    max_group_size = estimate_max_group_size(
        responses, ["competition_code"], document_limit
    )
    pair_key = ["snapshot_id", "previous_snapshot_id", "competition_code"]
    exploded = (
        Sequences.of(
            documents, SEASON_KEY, SNAPSHOT_ORDER, max_group_size, document_limit
        )
        .measure(before=Lag("snapshot_id", "listed"))
        .rows.filter("before.listed != listed")
        .withColumn("previous_snapshot_id", col("before.snapshot_id"))
        .selectExpr(
            *pair_key,
            "stack(2, false, before.listed, true, listed) AS (is_new, listed)",
        )
        .selectExpr(*pair_key, "is_new", "posexplode(listed) AS (position, match)")
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        exploded.groupBy(*pair_key, *named_exprs(match_id="match.id"))
        .agg(
            *named_exprs(
                old="max_by(match, position) FILTER (WHERE NOT is_new)",
                new="max_by(match, position) FILTER (WHERE is_new)",
            )
        )
        .filter("NOT (old <=> new)")
        .select(
            "snapshot_id",
            "match_id",
            "previous_snapshot_id",
            "competition_code",
            *named_exprs(
                change_type=change_type,
                old_status="old.status",
                new_status="new.status",
            ),
        )
    )


def standings_movement(responses: DataFrame) -> DataFrame:
    """Return each team's daily published position and points, with changes since its prior row."""
    day_key = [*SEASON_KEY, "snapshot_date"]
    team_key = [*SEASON_KEY, "team_id"]
    daily_standings = (
        parse_documents(responses, ["standings"], payloads=False)
        .filter("season_id IS NOT NULL AND record_count > 0")
        .withColumn("snapshot_date", to_date("fetched_at"))
        .groupBy("endpoint", *day_key)
        .agg(
            *named_exprs(
                standings=f"{last_by(['standings'], SNAPSHOT_ORDER)}.standings"
            )
        )
    )
    # A team's first entry is in the overall table; home and away tables follow it.
    entries = (
        flatten(daily_standings, "standings", keep=["snapshot_date"])
        .filter("team_id IS NOT NULL")
        .groupBy(*team_key, "snapshot_date")
        .agg(
            *named_exprs(
                entry=first_by(["position", "points"], ["group_index", "item_index"])
            )
        )
        .select(*team_key, "snapshot_date", "entry.*")
    )
    # Window partitions stay small because each holds at most one row per day.
    team_window = Window.partitionBy(*team_key).orderBy("snapshot_date")
    previous = lag(expr(struct_of(["snapshot_date", "position", "points"]))).over(
        team_window
    )
    return entries.withColumn("before", previous).select(
        *entries.columns,
        *named_exprs(
            previous_date="before.snapshot_date",
            places_gained="try_subtract(before.position, position)",
            points_gained="try_subtract(points, before.points)",
        ),
    )


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Return counts and first and last seen times per endpoint, JSON path and value type.

    Spark SQL cannot traverse a tree of unknown depth in one pass, so paths are counted per batch
    with ``mapInArrow``.
    """
    return (
        responses.select("endpoint", "fetched_at", "body")
        .mapInArrow(json_paths.count_paths, json_paths.COUNTS_SCHEMA)
        .groupBy("endpoint", "path", "json_type")
        .agg(
            *named_exprs(
                occurrences="sum(occurrences)",
                documents="sum(documents)",
                first_seen_at="min(first_seen_at)",
                last_seen_at="max(last_seen_at)",
            )
        )
    )
