"""Graph analysis of teams and matches: connected components and knockout brackets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.functions.football import IS_FINISHED, IS_TABLE_STAGE
from matchlake.operators.graphs import resolve_terminal_nodes, connected_components
from matchlake.operators.joins import join_aggregate
from matchlake.operators.sequences import NearestNonNull, Sequences
from matchlake.operators.sides import explode_match_sides
from matchlake.schemas import SEASON_KEY


def team_components(raw_matches: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Find each team's connected component over finished matches, labelled by its smallest id."""
    teams = (
        explode_match_sides(raw_matches)
        .select("team_id")
        .union(raw_teams.select("id"))
        .dropna()
        .distinct()
    )
    components = connected_components(
        raw_matches.filter(IS_FINISHED), "home_team_id", "away_team_id"
    )
    components = components.selectExpr("node AS team_id", "smallest AS component_id")
    members = teams.join(components, "team_id", "left").select(
        "team_id", *named_exprs(component_id="coalesce(component_id, team_id)")
    )
    non_root_counts = components.groupBy("component_id").count()
    return join_aggregate(members, non_root_counts, ["component_id"], "left").select(
        *members.columns, *named_exprs(component_size="1 + coalesce(count, 0)")
    )


def knockout_brackets(raw_matches: DataFrame) -> DataFrame:
    """Link each knockout match to its winner's next match and to the last match on that path."""
    winner = "CASE winner WHEN 'HOME_TEAM' THEN home_team_id WHEN 'AWAY_TEAM' THEN away_team_id END"
    match_cols = ["match_id", *SEASON_KEY, "stage", "winner_team_id"]
    # Forward as-of lookup: emit a row per team plus a probe row (``is_question``) for the winner.
    # The probe sorts after all matches with the same kick-off and resolves to the next match.
    timelines = (
        raw_matches.filter(f"NOT {IS_TABLE_STAGE}")
        .dropna(subset=[*SEASON_KEY, "utc_date"])
        .select(
            "*",
            *named_exprs(
                match_id="id", winner_team_id=f"if({IS_FINISHED}, {winner}, NULL)"
            ),
        )
        .selectExpr(
            *match_cols,
            "utc_date",
            """stack(3, home_team_id, false, nullif(away_team_id, home_team_id), false,
                     winner_team_id, true) AS (team_id, is_question)""",
        )
    )
    knockout_matches = timelines.filter("is_question").select(*match_cols)
    order_by = ["utc_date", "is_question", "match_id"]
    with_next_match = (
        Sequences.of(
            timelines.filter("team_id IS NOT NULL"), [*SEASON_KEY, "team_id"], order_by
        )
        .measure(
            next_match_id=NearestNonNull(
                "if(is_question, NULL, match_id)", backward=True
            )
        )
        .rows.filter("is_question")
        .select(*match_cols, "next_match_id")
    )
    undecided = knockout_matches.filter("winner_team_id IS NULL")
    bracket = with_next_match.unionByName(undecided, allowMissingColumns=True)
    return resolve_terminal_nodes(
        bracket, "match_id", "next_match_id", "winner_team_id"
    ).select(
        *bracket.columns,
        *named_exprs(
            last_match_id="`end`.node",
            steps_to_last="`end`.steps",
            last_winner_team_id="`end`.winner_team_id",
        ),
    )
