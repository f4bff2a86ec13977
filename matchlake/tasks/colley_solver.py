"""Solve the Colley equations for seasons that fit in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The rating error is bounded by half of the largest residual.
MAX_RESIDUAL = 1e-8


def rate_seasons(pairings: pa.Table) -> pa.Table:
    """Compute each team's Colley rating per season with the conjugate gradient method.

    ``pairings`` has one row per season, team and opponent. Seasons are independent, so they are
    solved together as one block-diagonal system.
    """
    codes = (
        pairings["competition_code"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    season_idx = _factorize_pairs(codes, pairings["season_id"].to_numpy())
    all_ids = np.concatenate(
        [pairings["team_id"].to_numpy(), pairings["opponent_id"].to_numpy()]
    )
    team_idx, opponent_idx = np.split(
        _factorize_pairs(np.tile(season_idx, 2), all_ids), 2
    )
    first_row_idx = np.unique(team_idx, return_index=True)[1]
    match_counts = pairings["played"].to_numpy()
    played, wins, losses = (
        np.bincount(team_idx, pairings[column].to_numpy()).astype(np.int64)
        for column in ("played", "wins", "losses")
    )

    def sum_over_opponents(values: np.ndarray) -> np.ndarray:
        return np.bincount(team_idx, match_counts * values[opponent_idx])

    diagonal = 2.0 + played
    rating = np.full(len(first_row_idx), 0.5)
    residual = (wins - losses) / 2
    direction = residual / diagonal
    while np.abs(residual).max() > MAX_RESIDUAL:
        matvec = diagonal * direction - sum_over_opponents(direction)
        sq_norm = residual @ (residual / diagonal)
        step_size = sq_norm / (direction @ matvec)
        rating = rating + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / sq_norm * direction
        )

    keys = pairings.select(["competition_code", "season_id", "team_id"]).take(
        first_row_idx
    )
    values = [played, wins, losses, rating, sum_over_opponents(rating) / played]
    names = [
        *keys.column_names,
        "played",
        "wins",
        "losses",
        "rating",
        "schedule_strength",
    ]
    return pa.table([*keys.columns, *values], names=names)


def _factorize_pairs(group_idx: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Encode each distinct (group index, ID) pair as a dense, zero-based integer.

    Group indices must be small non-negative integers.
    """
    distinct_ids, id_idx = np.unique(ids, return_inverse=True)
    pair_keys = group_idx.astype(np.int64) * len(distinct_ids) + id_idx
    return np.unique(pair_keys, return_inverse=True)[1]
