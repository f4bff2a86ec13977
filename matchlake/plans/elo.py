"""Elo ratings on a single scale across competitions, updated monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from matchlake.functions.expressions import named_exprs
from matchlake.operators.graphs import connected_components
from matchlake.operators.groups import solve_groups
from matchlake.operators.sides import rated_sides
from matchlake.sources.scratch import Scratch, materialize
from matchlake.tasks.elo_updates import (
    INITIAL_RATING,
    MIN_MONTHLY_MATCHES,
    MONTHLY_WEIGHT,
    rate_teams,
    score_residual,
)

_RATINGS_SCHEMA = (
    "team_id bigint, rating double, peak_rating double, matches_rated bigint"
)


def elo_ratings(raw_matches: DataFrame) -> DataFrame:
    """Compute each team's final and peak rating. Every match uses start-of-month ratings.

    Rating points move only within a connected component of the match graph, so each component is
    rated independently: a small one in a single task, a large one with one set of joins per month.
    """
    matches = rated_sides(raw_matches.filter("utc_date IS NOT NULL")).filter(
        "team_id < opponent_id"
    )
    components = connected_components(matches, "team_id", "opponent_id")
    pairings = (
        matches.groupBy(
            *named_exprs(month="trunc(date(utc_date), 'MM')"), "team_id", "opponent_id"
        )
        .agg(
            *named_exprs(
                played="count(*)",
                score="sum(decode(result, 'WIN', 1D, 'DRAW', 0.5D, 0D))",
            )
        )
        .join(components.withColumnRenamed("node", "team_id"), "team_id", "left")
        .withColumn("component", coalesce("smallest", "team_id"))
    )
    return solve_groups(
        pairings,
        ["component"],
        _RATINGS_SCHEMA,
        rate_teams,
        _compute_ratings_with_joins,
    )


def _compute_ratings_with_joins(pairings: DataFrame) -> DataFrame:
    """Process months in order, as each depends on the last. Only the month list is collected."""
    initial_rating = f"double({INITIAL_RATING})"
    ratings = (
        pairings.select(*named_exprs(team_id="explode(array(team_id, opponent_id))"))
        .distinct()
        .select(
            "team_id",
            *named_exprs(
                rating=initial_rating, peak_rating=initial_rating, matches_rated="0L"
            ),
        )
    )
    with Scratch(pairings.sparkSession) as scratch:
        partitioned_pairings = scratch.materialize(
            pairings.hint("rebalance", "month"), "month"
        )
        for month in sorted(
            row.month for row in pairings.select("month").distinct().collect()
        ):
            month_pairings = partitioned_pairings.filter(col("month") == month)
            ratings = _apply_monthly_update(
                scratch.materialize(ratings), month_pairings
            )
        return materialize(ratings)


def _apply_monthly_update(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Update ratings with one month's results, using sort-merge joins.

    Either side may look small, but a broadcast would go through the driver every month.
    """
    prior_ratings = ratings.select("team_id", "rating").hint("merge")
    residuals = (
        pairings.join(prior_ratings.toDF("team_id", "own"), "team_id")
        .join(prior_ratings.toDF("opponent_id", "opponent"), "opponent_id")
        .withColumn(
            "gain", score_residual(*map(col, ["score", "played", "own", "opponent"]))
        )
        .selectExpr(
            "stack(2, team_id, gain, opponent_id, -gain) AS (team_id, gain)", "played"
        )
    )
    mean_residual = (
        f"zeroifnull(sum(gain)) / greatest(sum(played), {MIN_MONTHLY_MATCHES})"
    )
    new_rating = f"max(rating) + {MONTHLY_WEIGHT} * {mean_residual}"
    update_aggs = named_exprs(
        rating=new_rating,
        peak_rating=f"greatest(max(peak_rating), {new_rating})",
        matches_rated="sum(coalesce(matches_rated, played))",
    )
    return (
        ratings.unionByName(residuals, allowMissingColumns=True)
        .groupBy("team_id")
        .agg(*update_aggs)
    )
