"""Expected goals from each team's attacking and defensive strength.

Uses Maher's (1982) model: expected goals are the venue average times the team's attack factor
times the opponent's defensive weakness. Strengths are shrunk towards 1, the unknown-team default.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs, sql_timestamp
from matchlake.functions.football import IS_FINISHED
from matchlake.operators.sides import explode_match_sides
from matchlake.sources.scratch import materialize

_HAS_SCORE = f"{IS_FINISHED} AND home_score >= 0 AND away_score >= 0"
# Pseudocount: every team starts with this many goals scored and conceded at the average rate.
_PRIOR_GOALS = 10.0


@dataclass(frozen=True)
class GoalsModel:
    """Average home and away goals, plus ``attack`` and ``leakiness`` factors for each team."""

    home_goals: float
    away_goals: float
    strengths: DataFrame

    @classmethod
    def fit(cls, raw_matches: DataFrame, refinements: int = 1) -> GoalsModel:
        """Fit on matches with a final score; each refinement adjusts for opponent strength."""
        training_matches = raw_matches.filter(_HAS_SCORE)
        # Smooth with one 1-1 pseudo-match to keep the averages positive, even on empty input.
        averages = (
            f"(1 + coalesce(sum({s}_score), 0)) / (1 + count(*))"
            for s in ("home", "away")
        )
        home_goals, away_goals = training_matches.selectExpr(*averages).first()
        sides = explode_match_sides(training_matches).filter("team_id IS NOT NULL")

        def estimate_strengths(sides_with_opponents: DataFrame) -> DataFrame:
            expected_for = f"{_by_venue(home_goals, away_goals)} * opponent_leakiness"
            expected_against = f"{_by_venue(away_goals, home_goals)} * opponent_attack"
            ratios = named_exprs(
                attack=_smoothed_ratio("goals_scored", expected_for),
                leakiness=_smoothed_ratio("goals_conceded", expected_against),
            )
            return materialize(sides_with_opponents.groupBy("team_id").agg(*ratios))

        strengths = estimate_strengths(
            sides.select("*", *named_exprs(opponent_attack="1", opponent_leakiness="1"))
        )
        for _ in range(refinements):
            strengths = estimate_strengths(
                _with_strengths(sides, strengths, "opponent")
            )
        return cls(home_goals, away_goals, strengths)

    def predict(self, sides: DataFrame) -> DataFrame:
        """Add ``expected_goals`` to match sides, using only their teams and venue."""
        features = _with_strengths(sides, self.strengths, "team")
        features = _with_strengths(features, self.strengths, "opponent")
        venue_average = _by_venue(self.home_goals, self.away_goals)
        expected = f"{venue_average} * team_attack * opponent_leakiness"
        return features.select(*sides.columns, *named_exprs(expected_goals=expected))


def forecast_goals(raw_matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on matches before ``cutoff``; return expected and actual goals for all later sides."""
    is_holdout = f"utc_date >= {sql_timestamp(cutoff)}"
    model = GoalsModel.fit(raw_matches.filter(f"NOT ({is_holdout})"))
    return model.predict(explode_match_sides(raw_matches.filter(is_holdout))).select(
        *named_exprs(match_id="id"),
        "home_away",
        "team_id",
        *named_exprs(actual_goals=f"if({_HAS_SCORE}, goals_scored, NULL)"),
        "expected_goals",
    )


def _smoothed_ratio(actual: str, expected: str) -> str:
    return f"({_PRIOR_GOALS} + sum({actual})) / ({_PRIOR_GOALS} + sum({expected}))"


def _by_venue(home_value: float, away_value: float) -> str:
    return f"if(home_away = 'HOME', {home_value}D, {away_value}D)"


def _with_strengths(sides: DataFrame, strengths: DataFrame, role: str) -> DataFrame:
    renamed = strengths.toDF(f"{role}_id", f"{role}_attack", f"{role}_leakiness")
    return sides.join(renamed, f"{role}_id", "left").fillna(1.0, renamed.columns[1:])
