"""Season ratings adjusted for strength of schedule, using Colley's method.

For every team, ``(2 + played) * rating = 1 + (wins - losses) / 2 + sum of opponents' ratings``.
The system is symmetric and diagonally dominant, so the conjugate gradient method converges quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from matchlake.functions.expressions import named_exprs
from matchlake.operators import sides
from matchlake.operators.groups import solve_groups
from matchlake.schemas import SEASON_KEY, SEASON_TEAM_KEY
from matchlake.sources.scratch import Scratch, materialize
from matchlake.tasks.colley_solver import MAX_RESIDUAL, rate_seasons

_RATINGS_SCHEMA = """competition_code string, season_id bigint, team_id bigint, played bigint,
              wins bigint, losses bigint, rating double, schedule_strength double"""


def colley_ratings(raw_matches: DataFrame) -> DataFrame:
    """Compute each team's season rating and the mean rating of its opponents.

    A typical season is solved in a single task. A season that exceeds the per-task limit on
    pairings is solved by the same method using iterative joins.
    """
    pairings = (
        sides.rated_sides(raw_matches.dropna(subset=SEASON_KEY))
        .groupBy(*SEASON_TEAM_KEY, "opponent_id")
        .agg(*named_exprs(played=sides.PLAYED, wins=sides.WINS, losses=sides.LOSSES))
    )
    return solve_groups(
        pairings, SEASON_KEY, _RATINGS_SCHEMA, rate_seasons, _compute_ratings_with_joins
    )


def _compute_ratings_with_joins(pairings: DataFrame) -> DataFrame:
    total_aggs = {column: f"sum({column})" for column in ("played", "wins", "losses")}
    team_cols = [*SEASON_TEAM_KEY, *total_aggs]
    initial_exprs = named_exprs(
        rating="0.5D",
        residual="(wins - losses) / 2",
        direction="residual / (2 + played)",
    )
    team_totals = pairings.groupBy(*SEASON_TEAM_KEY).agg(*named_exprs(**total_aggs))

    def weighted_dot(a: str, b: str) -> str:
        return f"sum({a} * {b} / (2 + played))"

    # Derive the next error from this iteration's sums to avoid a second aggregation.
    error = weighted_dot("residual", "residual")
    step = f"coalesce(try_divide({error}, sum(direction * image)), 0)"
    next_error = f"""{error} - 2 * {step} * {weighted_dot("residual", "image")}
                     + power({step}, 2) * {weighted_dot("image", "image")}"""
    coefficient_aggs = named_exprs(
        step=step, momentum=f"greatest(try_divide({next_error}, {error}), 0)"
    )
    update_exprs = named_exprs(
        rating="rating + step * direction",
        residual="residual - step * image",
        direction="(residual - step * image) / (2 + played) + momentum * direction",
    )
    matvec_exprs = named_exprs(image="(2 + played) * direction - opponents")
    with Scratch(pairings.sparkSession) as scratch:
        state = team_totals.select("*", *initial_exprs)
        # Each iteration writes twice; the first write also measures the previous one's residual.
        while True:
            observation = Observation()
            state = _with_opponents_sum(state, pairings, "direction").select(
                "*", *matvec_exprs
            )
            state = scratch.materialize(
                state.observe(observation, *named_exprs(left="max(abs(residual))"))
            )
            if observation.get["left"] <= MAX_RESIDUAL:
                break
            coefficients = scratch.materialize(
                state.groupBy(*SEASON_KEY).agg(*coefficient_aggs)
            )
            state = state.join(coefficients, list(SEASON_KEY)).select(
                *team_cols, *update_exprs
            )
        ratings = _with_opponents_sum(state.drop("opponents"), pairings, "rating")
        strength_exprs = named_exprs(schedule_strength="opponents / played")
        return materialize(ratings.select(*team_cols, "rating", *strength_exprs))


def _with_opponents_sum(
    teams: DataFrame, pairings: DataFrame, column: str
) -> DataFrame:
    """Add ``opponents``: the sum of the opponent's ``column`` over a team's matches."""
    opponent_values = teams.select(
        *SEASON_KEY, *named_exprs(opponent_id="team_id", value=column)
    )
    opponent_sums = (
        pairings.join(opponent_values, [*SEASON_KEY, "opponent_id"])
        .groupBy(*SEASON_TEAM_KEY)
        .agg(*named_exprs(opponents="sum(played * value)"))
    )
    return teams.join(opponent_sums, list(SEASON_TEAM_KEY))
