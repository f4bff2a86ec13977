"""Forecast home win, draw and away win probabilities and the resulting expected points."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchlake.functions.expressions import named_exprs, sql_timestamp
from matchlake.functions.football import (
    DRAW_POINTS,
    HAS_WINNER,
    IS_FINISHED,
    IS_TABLE_STAGE,
    WIN_POINTS,
)
from matchlake.operators.sides import explode_match_sides
from matchlake.schemas import SEASON_TEAM_KEY
from matchlake.sources.scratch import materialize

_IS_LABELLED = f"({IS_FINISHED} AND {HAS_WINNER})"
_LABEL = "decode(winner, 'HOME_TEAM', 0, 'DRAW', 1, 'AWAY_TEAM', 2)"
_PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")

# Per-match features from the home team's perspective; negated for the away team.
_FEATURE_EXPRS = {
    "margin": "greatest(-4, least(4, coalesce(bigint(home_score) - away_score, 0)))",
    "balance": f"(1 - {_LABEL})",
}
# Smoothing prior: every team starts as if it had drawn this many matches.
_PRIOR_MATCHES = 6
# Shrinkage: after this many matches in a season, half of a team's mean residual carries forward.
_FORM_MATCHES = 50
# Probability floor, so that no outcome has zero probability.
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class OutcomeModel:
    """A multinomial logistic regression on the difference between two teams' historical stats."""

    records: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, raw_matches: DataFrame) -> OutcomeModel:
        """Fit the model on finished matches with a known outcome.

        The features are binned and counted first, so the regression iterates over a histogram of
        bounded size regardless of the number of matches.
        """
        labelled = raw_matches.filter(_IS_LABELLED)
        # Subtract the mean home advantage so that teams playing mostly at home are not overrated.
        home_means = labelled.selectExpr(
            *(f"avg({sql})" for sql in _FEATURE_EXPRS.values())
        ).first()
        centred_exprs = {
            n: f"{_FEATURE_EXPRS[n]} - ({mean or 0}D)"
            for n, mean in zip(_FEATURE_EXPRS, home_means)
        }
        labelled = labelled.select("*", *named_exprs(**centred_exprs))
        sum_exprs = {
            name: f"sum(if(home_away = 'HOME', {name}, -{name}))"
            for name in _FEATURE_EXPRS
        }
        team_stats = materialize(
            explode_match_sides(labelled)
            .filter("team_id IS NOT NULL")
            .groupBy("team_id")
            .agg(*named_exprs(played="count(*)", **sum_exprs))
        )
        histogram = (
            _with_features(labelled, team_stats, in_records=True)
            .groupBy(
                *named_exprs(
                    label=_LABEL,
                    features="transform(features, x -> round(20 * x) / 20)",
                )
            )
            .count()
        )
        # Add one synthetic match between equal teams per outcome, so all three classes are present.
        prior = raw_matches.sparkSession.range(
            len(_PROBABILITY_COLUMNS), numPartitions=1
        ).select(
            *named_exprs(
                label="int(id)",
                features=f"array_repeat(0D, {len(_FEATURE_EXPRS) + 1})",
                count="1L",
            )
        )
        training_data = materialize(histogram.union(prior)).coalesce(1)
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        return cls(team_stats, estimator.fit(_vectorize_features(training_data)))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.records.write.parquet(f"{path}/records")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return cls(spark.read.parquet(f"{path}/records"), regression)

    def predict(self, matches: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away``, using only each match's teams and stage."""
        featurized = _vectorize_features(
            _with_features(matches, self.records, in_records=False)
        )
        scored = self.regression.transform(featurized).withColumn(
            "p", vector_to_array("probability")
        )
        remaining_mass = 1 - len(_PROBABILITY_COLUMNS) * _MIN_PROBABILITY
        probability_exprs = {
            name: f"{_MIN_PROBABILITY} + {remaining_mass} * p[{label}]"
            for label, name in enumerate(_PROBABILITY_COLUMNS)
        }
        return scored.select(*matches.columns, *named_exprs(**probability_exprs))


def forecast_outcomes(
    raw_matches: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on matches before ``cutoff``, save the model, and score matches from ``cutoff`` on."""
    is_holdout = f"utc_date >= {sql_timestamp(cutoff)}"
    OutcomeModel.fit(raw_matches.filter(f"NOT ({is_holdout})")).save(model_path)
    model = OutcomeModel.load(raw_matches.sparkSession, model_path)
    return model.predict(raw_matches.filter(is_holdout)).select(
        *named_exprs(match_id="id", actual=f"if({_IS_LABELLED}, winner, NULL)"),
        *_PROBABILITY_COLUMNS,
    )


def forecast_season_points(raw_matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Return expected and actual points from ``cutoff`` on, for teams in mid-season at that time."""
    is_holdout = f"(utc_date >= {sql_timestamp(cutoff)})"
    model = OutcomeModel.fit(raw_matches.filter(f"NOT {is_holdout}"))
    expected_points = f"{WIN_POINTS} * if(home_away = 'HOME', p_home, p_away) + {DRAW_POINTS} * p_draw"
    residual_sum = f"sum(if({is_holdout}, 0, points_earned - ({expected_points})))"
    form_adjustment = f"{residual_sum} / ({_FORM_MATCHES} + count_if(NOT {is_holdout}))"
    forecast = f"sum(if({is_holdout}, {expected_points}, 0)) + count_if({is_holdout}) * {form_adjustment}"
    max_points = f"{WIN_POINTS} * count_if({is_holdout})"
    return (
        explode_match_sides(
            model.predict(raw_matches.filter(f"{is_holdout} OR {IS_FINISHED}"))
        )
        .dropna(subset=[*SEASON_TEAM_KEY, "utc_date"])
        .groupBy(*SEASON_TEAM_KEY)
        .agg(
            *named_exprs(
                has_started=f"bool_or(NOT {is_holdout})",
                points_so_far=f"sum(if({is_holdout}, 0, points_earned))",
                remaining=f"count_if({is_holdout})",
                actual_points=f"sum(if({is_holdout} AND {IS_FINISHED}, points_earned, 0))",
                expected_points=f"greatest(0, least({max_points}, {forecast}))",
            )
        )
        .filter("has_started AND remaining > 0")
        .drop("has_started")
    )


def _with_features(
    matches: DataFrame, team_stats: DataFrame, in_records: bool
) -> DataFrame:
    """Add the ``features`` array column.

    Set ``in_records`` when the matches are included in ``team_stats``. Each match's contribution
    is then subtracted (leave-one-out) to prevent target leakage.
    """

    def build_mean_expr(side: str, name: str) -> str:
        total = f"{side}.{name}"
        count = f"{side}.played + {_PRIOR_MATCHES}"
        if in_records:
            total = f"{total} {'-' if side == 'home' else '+'} {name}"
            count = f"{count} - 1"
        return f"coalesce(({total}) / ({count}), 0)"

    for side in ("home", "away"):
        side_stats = team_stats.selectExpr(
            f"team_id AS {side}_team_id", f"struct(*) AS {side}"
        )
        matches = matches.join(side_stats, f"{side}_team_id", "left")
    diff_exprs = [
        f"{build_mean_expr('home', name)} - {build_mean_expr('away', name)}"
        for name in _FEATURE_EXPRS
    ]
    is_knockout = f"double(coalesce(NOT {IS_TABLE_STAGE}, false))"
    return matches.withColumn(
        "features", expr(f"array({', '.join(diff_exprs)}, {is_knockout})")
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
