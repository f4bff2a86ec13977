"""Monte Carlo simulation of final standings for small league tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

PROBABILITIES_SCHEMA = "table binary, team_id bigint, p_first double, p_qualified double, p_relegated double"

_CELLS_PER_BATCH = 1 << 21


def simulate_final_standings(num_trials: int, team_fixtures: pa.Table) -> pa.Table:
    """Estimate each team's probability of finishing first, qualifying and being relegated.

    ``team_fixtures`` has one row per team and remaining match, or a placeholder row for a team
    with none left. Each trial samples a uniform ``u`` in [0, 1) per match. A team wins if ``u``
    (``1 - u`` for the away team) is below its ``p_win``.
    """
    fixtures_pdf = team_fixtures.sort_by([("team_id", "ascending")]).to_pandas()
    results = []
    for key, group in fixtures_pdf.groupby("table"):
        teams = group.drop_duplicates("team_id")
        limits = np.stack([np.ones(len(teams)), teams["qualifying"], teams["staying"]])
        p_first, p_qualified, p_safe = (
            _count_ranks_within_limits(group, limits, num_trials) / num_trials
        )
        probs = {
            "p_first": p_first,
            "p_qualified": p_qualified,
            "p_relegated": 1 - p_safe,
        }
        results.append(
            pa.table({"table": [key] * len(teams), "team_id": teams["team_id"]} | probs)
        )
    return pa.concat_tables(results)


def _count_ranks_within_limits(
    fixtures: pd.DataFrame, limits: np.ndarray, num_trials: int
) -> np.ndarray:
    """For each row of ``limits``, count the trials where each team's rank is at most its limit."""
    offsets = np.unique(fixtures["team_id"], return_index=True)[1]
    match_idx = np.unique(fixtures["match_id"], return_inverse=True)[1]
    is_home, p_win, p_draw = (
        fixtures[name].to_numpy() for name in ("is_home", "p_win", "p_draw")
    )
    points = fixtures["points"].to_numpy()[offsets]
    goal_rank = np.unique(
        fixtures["goal_difference"].to_numpy()[offsets], return_inverse=True
    )[1]

    rng = np.random.default_rng(0)
    counts = np.zeros(limits.shape)
    batch_size = max(_CELLS_PER_BATCH // len(fixtures), 1)
    for start in range(0, num_trials, batch_size):
        u = rng.random((min(batch_size, num_trials - start), match_idx.max() + 1))[
            :, match_idx
        ]
        u = np.where(is_home, u, 1 - u)
        points_won = np.add.reduceat(
            2 * (u < p_win) + (u < p_win + p_draw), offsets, axis=1
        )
        sort_key = (
            (points + points_won) * len(offsets)
            + goal_rank
            + rng.random(points_won.shape)
        )
        ranks = (-sort_key).argsort(axis=1).argsort(axis=1) + 1
        counts += (ranks[:, None] <= limits).sum(axis=0)
    return counts
