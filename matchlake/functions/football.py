"""Football business rules as SQL expressions over match columns."""

from __future__ import annotations

# Match statuses documented by the upstream API.
STATUSES = (
    "SCHEDULED",
    "LIVE",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "POSTPONED",
    "CANCELLED",
    "SUSPENDED",
    "TIMED",
)
RESULTS = ("WIN", "DRAW", "LOSS")
WIN_POINTS = 3
DRAW_POINTS = 1

IS_FINISHED = "(status <=> 'FINISHED')"
IS_UPCOMING = "(status IN ('SCHEDULED', 'TIMED'))"
IS_LIVE = "(status IN ('LIVE', 'IN_PLAY', 'PAUSED'))"
HAS_WINNER = "(winner IS NOT NULL AND winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW'))"
IS_TABLE_STAGE = "(stage IN ('REGULAR_SEASON', 'GROUP_STAGE'))"

MATCH_GOALS = "(bigint(coalesce(home_score, 0)) + coalesce(away_score, 0))"
WINNER_NAME = """CASE winner WHEN 'HOME_TEAM' THEN home_team_name
                             WHEN 'AWAY_TEAM' THEN away_team_name
                             WHEN 'DRAW' THEN 'DRAW' END"""


def result_expr(is_home: str, winner: str = "winner") -> str:
    """Derive a team's WIN, DRAW, LOSS or null from ``winner``; shoot-outs make scores unreliable."""
    return f"""CASE {winner} WHEN 'HOME_TEAM' THEN if({is_home}, 'WIN', 'LOSS')
                             WHEN 'AWAY_TEAM' THEN if({is_home}, 'LOSS', 'WIN')
                             WHEN 'DRAW' THEN 'DRAW' END"""


def points_expr(is_home: str, winner: str = "winner") -> str:
    """Compute the points a team earns from a match, or 0 if the outcome is unknown."""
    return f"""CASE {winner} WHEN if({is_home}, 'HOME_TEAM', 'AWAY_TEAM') THEN {WIN_POINTS}
                             WHEN 'DRAW' THEN {DRAW_POINTS} ELSE 0 END"""
