"""Monthly Elo rating updates for groups of teams that fit in a single task."""

from __future__ import annotations

from typing import TypeVar

import numpy as np
import pyarrow as pa

# NumPy arrays or Spark columns.
Numbers = TypeVar("Numbers")

INITIAL_RATING = 1500.0
# The rating gap at which the stronger team is expected to score ten times as much.
RATING_SCALE = 400.0
# The monthly update is this weight times the mean score residual. The mean's denominator is
# floored at the minimum match count.
MONTHLY_WEIGHT = 200.0
MIN_MONTHLY_MATCHES = 10


def score_residual(
    score: Numbers, played: Numbers, rating: Numbers, opp_rating: Numbers
) -> Numbers:
    """Return a team's actual score against an opponent minus its expected Elo score."""
    return score - played / (1 + 10 ** ((opp_rating - rating) / RATING_SCALE))


def rate_teams(pairings: pa.Table) -> pa.Table:
    """Compute each team's Elo rating from one input row per month and pair of teams."""
    pairings = pairings.sort_by("month")
    month, played, score = (
        pairings[name].to_numpy() for name in ("month", "played", "score")
    )
    all_ids = np.stack(
        [pairings["team_id"].to_numpy(), pairings["opponent_id"].to_numpy()]
    )
    team_ids, team_idx = np.unique(all_ids, return_inverse=True)
    team_idx = team_idx.reshape(all_ids.shape)

    def sum_by_team(
        rows: np.ndarray, values: np.ndarray, opp_values: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            team_idx[:, rows].ravel(),
            np.concatenate([values, opp_values]),
            len(team_ids),
        )

    rating = peak_rating = np.full(len(team_ids), INITIAL_RATING)
    matches_rated = np.zeros(len(team_ids))
    for rows in np.split(np.arange(len(month)), np.flatnonzero(np.diff(month)) + 1):
        residual = score_residual(score[rows], played[rows], *rating[team_idx[:, rows]])
        matches = sum_by_team(rows, played[rows], played[rows])
        mean_residual = sum_by_team(rows, residual, -residual) / np.maximum(
            matches, MIN_MONTHLY_MATCHES
        )
        rating = rating + MONTHLY_WEIGHT * mean_residual
        peak_rating = np.maximum(peak_rating, rating)
        matches_rated = matches_rated + matches
    columns = [team_ids, rating, peak_rating, matches_rated.astype(np.int64)]
    return pa.table(
        columns, names=["team_id", "rating", "peak_rating", "matches_rated"]
    )
