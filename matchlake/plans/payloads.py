"""Backfill, drift detection and repair based on each stored match's raw JSON payload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.functions.json_values import (
    json_length,
    json_string,
    json_typed,
    to_text,
    with_json_tree,
)
from matchlake.plans.merges import PAYLOAD_OUTDATED, matches_with_outdated_flag
from matchlake.schemas import RAW_MATCHES, Field
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse

# Insert-only columns: they keep their first value although upstream is known to change them.
_FROZEN_COLUMNS = (
    "utc_date",
    "season_id",
    "matchday",
    "stage",
    "group_name",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
)
_FROZEN_FIELDS = [RAW_MATCHES.field(name) for name in _FROZEN_COLUMNS]
# Attribute columns mapped to the id column they must stay consistent with.
_ID_COLUMN_BY_ATTRIBUTE = {
    "home_team_name": "home_team_id",
    "away_team_name": "away_team_id",
    "season_start_date": "season_id",
    "season_end_date": "season_id",
}

BACKFILLED_COLUMNS = {
    "half_time_home": json_typed("score.halfTime.home", "int"),
    "half_time_away": json_typed("score.halfTime.away", "int"),
    "duration": json_string("score.duration"),
    "attendance": json_typed("attendance", "int"),
    "referee_count": json_length("referees"),
    "first_referee_id": json_typed("referees[0].id", "bigint"),
    "first_referee_name": json_string("referees[0].name"),
}


def with_backfilled_columns(raw_matches: DataFrame) -> DataFrame:
    """Add payload fields that the load does not extract. Missing or invalid values become null."""
    parsed = with_json_tree(raw_matches, "raw_payload")
    return parsed.select(*raw_matches.columns, *named_exprs(**BACKFILLED_COLUMNS))


def frozen_column_drift(raw_matches: DataFrame) -> DataFrame:
    """Return one row per match and frozen column whose value differs from the latest payload."""
    stack_args = ", ".join(
        f"'{f.name}', is_object AND NOT ({f.name} <=> latest_{f.name}), "
        f"{to_text(f.name, f.type)}, {to_text(f'latest_{f.name}', f.type)}"
        for f in _FROZEN_FIELDS
    )
    aliases = "(column_name, has_drifted, stored_value, payload_value)"
    return (
        _with_latest_values(raw_matches, _FROZEN_FIELDS)
        .selectExpr(
            "id AS match_id",
            "*",
            f"stack({len(_FROZEN_FIELDS)}, {stack_args}) AS {aliases}",
        )
        .filter("has_drifted")
        .select(
            "match_id",
            "column_name",
            "competition_code",
            "stored_value",
            "payload_value",
        )
    )


def repair_frozen_columns(warehouse: Warehouse) -> DataFrame:
    """Update each stored match's frozen columns from its payload and return the changed rows.

    This fills in the teams of knockout matches that were first loaded before the draw. Missing or
    invalid payload values never overwrite stored ones, except that a changed team or season id
    also updates the name or dates, even to null. Matches updated by a feed merge since their
    payload was loaded are skipped.
    """
    table = matches_with_outdated_flag(warehouse)
    fields = [
        RAW_MATCHES.field(name)
        for name in dict.fromkeys([*_FROZEN_COLUMNS, *_ID_COLUMN_BY_ATTRIBUTE])
    ]
    repair_exprs = {field.name: _repair_expr(field) for field in fields}
    changed_names = ", ".join(
        f"if({c} <=> {expr}, NULL, '{c}')" for c, expr in repair_exprs.items()
    )
    # Filter by exploding a zero- or one-element array to avoid parsing the payload twice.
    explode_if_changed = (
        f"explode(array_remove(array(concat_ws(',', {changed_names})), ''))"
    )
    columns = {column: repair_exprs.get(column, column) for column in table.columns}
    current = _with_latest_values(
        table.read().filter(f"{PAYLOAD_OUTDATED} IS NULL"), fields
    )
    updates = materialize(
        current.select(*named_exprs(**columns, repaired_columns=explode_if_changed))
    )
    table.replace(updates)
    return updates.select("id", "repaired_columns", *repair_exprs)


def _repair_expr(field: Field) -> str:
    latest = f"latest_{field.name}"
    if field.max_length:
        latest = f"if(length({latest}) <= {field.max_length}, {latest}, NULL)"
    if (id_column := _ID_COLUMN_BY_ATTRIBUTE.get(field.name)) is None:
        return f"coalesce({latest}, {field.name})"
    return f"""CASE WHEN latest_{id_column} IS NULL THEN {field.name}
                    WHEN latest_{id_column} <=> {id_column} THEN coalesce({latest}, {field.name})
                    ELSE {latest} END"""


def _with_latest_values(raw_matches: DataFrame, fields: list[Field]) -> DataFrame:
    latest = {f"latest_{f.name}": json_typed(f.path, f.type) for f in fields}
    return with_json_tree(raw_matches, "raw_payload").select(
        "*", *named_exprs(**latest)
    )
