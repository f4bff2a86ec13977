"""Team totals per competition, maintained incrementally from match changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.operators.joins import join_null_safe
from matchlake.operators.sides import finished_sides
from matchlake.plans.merges import matches_with_outdated_flag, prepare_feed_merge
from matchlake.schemas import RAW_MATCHES, RESULT_COLUMNS
from matchlake.sources.scratch import Scratch
from matchlake.sources.warehouse import Table, Warehouse

TEAM_KEY = ("competition_code", "team_id")

# Match columns that the totals depend on, in addition to the result columns.
FIXTURE_COLUMNS = ("competition_code", "home_team_id", "away_team_id")

# SQL expressions for the amount that one side of a finished match adds to each total.
_CONTRIBUTIONS = {
    "matches_played": "1",
    "wins": "int(result <=> 'WIN')",
    "draws": "int(result <=> 'DRAW')",
    "losses": "int(result <=> 'LOSS')",
    "total_points": "points_earned",
    "goals_scored": "goals_scored",
    "goals_conceded": "goals_conceded",
}


class TeamTotals:
    """An aggregate table with one row per competition and team with at least one finished match."""

    def __init__(self, warehouse: Warehouse, name: str = "team_totals") -> None:
        metrics_ddl = ", ".join(f"{metric} bigint" for metric in _CONTRIBUTIONS)
        schema = f"competition_code string, team_id bigint, {metrics_ddl}"
        self.table = warehouse.table(name, schema, TEAM_KEY)

    def rebuild(self, matches_df: DataFrame) -> None:
        self.table.overwrite(
            _signed_totals(matches_df.select("*", *named_exprs(sign="1L")))
        )

    def apply(self, matches_table: Table, merged_df: DataFrame, batch_id: str) -> None:
        """Update the totals and write the upsert result ``merged_df`` to ``matches_table``.

        Totals are written first because a retry needs the pre-merge matches to compute the deltas.
        If a run fails between the writes, retrying the same ``batch_id`` writes only the matches.
        """
        with Scratch(self.table.spark) as scratch:
            merged_df = scratch.materialize(merged_df)
            totals_df = scratch.materialize(self._adjusted(merged_df))
            has_matches = "matches_played > 0"
            self.table.replace(
                totals_df.filter(has_matches),
                totals_df.filter(f"NOT {has_matches}"),
                batch_id,
            )
            matches_table.replace(merged_df, batch=batch_id)

    def _adjusted(self, merged_df: DataFrame) -> DataFrame:
        """Return affected teams' totals, retracting ``previous`` match values and adding the new ones."""
        columns = [*FIXTURE_COLUMNS, *RESULT_COLUMNS]
        old_state = struct_of(f"previous.{c} AS {c}" for c in columns)
        new_state = struct_of(columns)
        deltas_df = _signed_totals(
            merged_df.filter(f"{old_state} != {new_state}")
            .selectExpr(f"stack(2, -1L, {old_state}, 1L, {new_state}) AS (sign, match)")
            .select("sign", "match.*")
        )
        existing_df = self.table.read(near=deltas_df)
        existing_df = existing_df.select(
            *TEAM_KEY, *named_exprs(stored=struct_of(_CONTRIBUTIONS))
        )
        return join_null_safe(deltas_df, existing_df, TEAM_KEY, "left").select(
            *TEAM_KEY,
            *named_exprs(
                **{c: f"{c} + coalesce(stored.{c}, 0)" for c in _CONTRIBUTIONS}
            ),
        )


def current_totals(warehouse: Warehouse) -> TeamTotals:
    """Return the warehouse's team totals, building them from the stored matches on first use."""
    totals = TeamTotals(warehouse)
    if not totals.table.exists():
        totals.rebuild(warehouse.raw(RAW_MATCHES).read())
    return totals


def merge_into_totals(warehouse: Warehouse, feed_df: DataFrame, batch_id: str) -> None:
    """Upsert a batch of match feed records and apply the resulting deltas to the totals."""
    matches_table = matches_with_outdated_flag(warehouse)
    with prepare_feed_merge(matches_table, feed_df, RAW_MATCHES.mutable) as merged_df:
        current_totals(warehouse).apply(matches_table, merged_df, batch_id)


def changed_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return teams whose match count, points or goals changed, treating missing rows as zeros."""
    metrics = ["matches_played", "total_points", "goals_scored", "goals_conceded"]
    df = old_df.select("*", *named_exprs(sign="-1")).unionByName(
        new_df.select("*", *named_exprs(sign="1"))
    )
    return (
        df.groupBy(*TEAM_KEY)
        .agg(
            *named_exprs(
                **{metric: f"sum(if(sign = 1, {metric}, 0))" for metric in metrics}
            ),
            *named_exprs(
                change=struct_of(
                    f"sum(sign * {metric}) AS {metric}" for metric in metrics
                )
            ),
        )
        .filter(" OR ".join(f"change.{metric} != 0" for metric in metrics))
        .select(
            *TEAM_KEY,
            *metrics,
            *named_exprs(
                played_change="change.matches_played",
                points_change="change.total_points",
            ),
        )
    )


def _signed_totals(matches_df: DataFrame) -> DataFrame:
    agg_exprs = {
        metric: f"sum(sign * {expr})" for metric, expr in _CONTRIBUTIONS.items()
    }
    return finished_sides(matches_df).groupBy(*TEAM_KEY).agg(*named_exprs(**agg_exprs))
