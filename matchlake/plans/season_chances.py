"""Monte Carlo estimates of each team's first-place, qualification and relegation probabilities."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.functions.football import DRAW_POINTS, WIN_POINTS
from matchlake.operators.groups import solve_groups
from matchlake.operators.numbering import rank_within
from matchlake.operators.sides import explode_match_sides
from matchlake.plans.qualification import TABLE_KEY, table_matches, team_outlooks
from matchlake.schemas import SEASON_KEY, SEASON_TEAM_KEY
from matchlake.sources.scratch import materialize
from matchlake.tasks import table_draws

# With this many simulations, an error of 0.03 is six standard deviations.
NUM_SIMULATIONS = 10_000

_TEAM_COLUMNS = (
    "table",
    "team_id",
    "points",
    "goal_difference",
    "qualifying",
    "staying",
)


def season_chances(
    raw_matches: DataFrame,
    raw_standings: DataFrame,
    season_places: DataFrame,
    draws: int = NUM_SIMULATIONS,
) -> DataFrame:
    """Return ``p_first``, ``p_qualified`` and ``p_relegated`` per ``qualification_status`` row.

    In each remaining match, a team's win, draw and loss weights are 1 + its wins + the opponent's
    losses, 1 + both teams' draws, and 1 + its losses + the opponent's wins. Teams are ranked by
    points, then current goal difference, then a random tiebreaker. Null place counts default to 0.
    Tables whose order is already decided are not simulated, and results are deterministic.
    """
    matches = table_matches(raw_matches)
    teams = materialize(
        team_outlooks(matches, raw_standings, season_places).select(
            "*",
            *named_exprs(
                table=f"unhex(md5(to_json({struct_of(TABLE_KEY)})))",
                qualifying="zeroifnull(qualifying_places)",
                staying="teams - zeroifnull(relegation_places)",
            ),
        )
    )
    undecided_tables = teams.filter("best_rank < worst_rank").select("table").distinct()
    probabilities = solve_groups(
        _remaining_sides(
            teams.join(undecided_tables, "table", "left_semi"), teams, matches
        ),
        ["table"],
        table_draws.PROBABILITIES_SCHEMA,
        in_task=lambda sides: table_draws.simulate_final_standings(draws, sides),
        by_joins=partial(_simulate_with_joins, draws),
    )
    return teams.join(probabilities, ["table", "team_id"], "left").select(
        *SEASON_TEAM_KEY,
        "group_name",
        "points",
        "remaining",
        *named_exprs(
            p_first="coalesce(p_first, double(worst_rank = 1))",
            p_qualified="coalesce(p_qualified, double(worst_rank <= qualifying))",
            p_relegated="coalesce(p_relegated, double(worst_rank > staying))",
        ),
    )


def _remaining_sides(
    teams_to_simulate: DataFrame, teams: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per team and remaining match; a team with none gets a placeholder loss."""
    opponents = teams.select(
        *SEASON_KEY,
        *named_exprs(opponent_id="team_id", other="struct(wins, draws, losses)"),
    )
    fixtures = (
        explode_match_sides(matches.filter("is_placed AND is_remaining"))
        .join(opponents, [*SEASON_KEY, "opponent_id"], "left")
        .select(*SEASON_TEAM_KEY, "id", "home_away", "other")
    )
    total_weight = "(3 + wins + draws + losses + zeroifnull(other.wins + other.draws + other.losses))"
    return teams_to_simulate.join(fixtures, list(SEASON_TEAM_KEY), "left").select(
        *_TEAM_COLUMNS,
        *named_exprs(
            match_id="zeroifnull(id)",
            is_home="NOT home_away <=> 'AWAY'",
            p_win=f"if(id IS NULL, 0, 1 + wins + zeroifnull(other.losses)) / {total_weight}",
            p_draw=f"if(id IS NULL, 0, 1 + draws + zeroifnull(other.draws)) / {total_weight}",
        ),
    )


def _simulate_with_joins(draws: int, sides: DataFrame) -> DataFrame:
    """Distribute the simulation of tables too large for one task, using hashes as random numbers."""
    random_value = "(xxhash64(match_id, draw) / pow(2, 64) + 0.5)"
    match_points = f"""CASE WHEN number < p_win THEN {WIN_POINTS}
                      WHEN number < p_win + p_draw THEN {DRAW_POINTS} ELSE 0 END"""
    num_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    final_standings = (
        sides.repartition(num_partitions, "table", "team_id", "match_id")
        .select("*", *named_exprs(draw=f"explode(sequence(1, {draws}))"))
        .select(
            "*", *named_exprs(number=f"if(is_home, {random_value}, 1 - {random_value})")
        )
        .groupBy(*_TEAM_COLUMNS, "draw")
        .agg(
            *named_exprs(
                final=f"points + sum({match_points})",
                lot="double(xxhash64('lot', team_id, draw))",
            )
        )
    )
    rank_columns = ["final", "goal_difference", "lot"]
    return (
        rank_within(
            materialize(final_standings),
            ["table", "draw"],
            "team_id",
            rank_columns,
            "rank",
        )
        .groupBy("table", "team_id")
        .agg(
            *named_exprs(
                p_first="avg(int(rank = 1))",
                p_qualified="avg(int(rank <= qualifying))",
                p_relegated="avg(int(rank > staying))",
            )
        )
    )
