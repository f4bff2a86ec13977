"""Tests that ML models beat naive baselines on held-out matches without target leakage."""

import random
from collections import Counter
from math import log
from statistics import fmean

import numpy as np
import pytest

from matchlake.plans.outcome_forecasts import OutcomeModel
from matchlake.plans.team_profiles import team_clusters
from matchlake.queries import analyses
from matchlake.schemas import RAW_MATCHES
from tests.support import make_df, make_finished_match, read_rows, values, write_tables

PROBABILITY_COLUMN_BY_OUTCOME = {
    "HOME_TEAM": "p_home",
    "DRAW": "p_draw",
    "AWAY_TEAM": "p_away",
}


def read_finished_matches_before(data_dir, cut_off):
    finished_matches = (
        match
        for match in read_rows(data_dir, RAW_MATCHES)
        if match["status"] == "FINISHED"
    )
    return [
        match
        for match in finished_matches
        if match["utc_date"] and match["utc_date"] < cut_off
    ]


def test_outcome_model_beats_class_frequency_baseline(spark, sample_dir):
    train_matches = read_finished_matches_before(
        sample_dir, analyses.MATCH_FORECAST_CUT_OFF
    )
    outcome_counts = Counter(
        match["winner"]
        for match in train_matches
        if match["winner"] in PROBABILITY_COLUMN_BY_OUTCOME
    )
    predictions = analyses.match_outcome_model(spark, sample_dir).dropna().collect()
    assert len(predictions) > 250
    baseline_log_loss = fmean(
        -log(outcome_counts[row.actual] / outcome_counts.total()) for row in predictions
    )
    assert (
        fmean(
            -log(row[PROBABILITY_COLUMN_BY_OUTCOME[row.actual]]) for row in predictions
        )
        < 0.97 * baseline_log_loss
    )


def test_goals_model_beats_home_away_mean_baseline(spark, sample_dir):
    train_matches = read_finished_matches_before(
        sample_dir, analyses.MATCH_FORECAST_CUT_OFF
    )
    scores = [(m["home_score"], m["away_score"]) for m in train_matches]
    mean_goals = dict(
        zip(["HOME", "AWAY"], np.mean([s for s in scores if None not in s], axis=0))
    )
    predictions = (
        analyses.goals_model(spark, sample_dir).dropna(subset="actual_goals").collect()
    )
    baseline_mse = fmean(
        (row.actual_goals - mean_goals[row.home_away]) ** 2 for row in predictions
    )
    assert (
        fmean((row.actual_goals - row.expected_goals) ** 2 for row in predictions)
        < 0.95 * baseline_mse
    )


def test_points_forecast_beats_mean_points_per_match_baseline(spark, sample_dir):
    train_matches = read_finished_matches_before(
        sample_dir, analyses.SEASON_FORECAST_CUT_OFF
    )
    points_per_match = fmean(
        {"HOME_TEAM": 1.5, "AWAY_TEAM": 1.5, "DRAW": 1}.get(m["winner"], 0)
        for m in train_matches
    )
    teams = analyses.season_points_forecast(spark, sample_dir).collect()
    assert len(teams) > 100
    baseline_mse = fmean(
        (team.actual_points - points_per_match * team.remaining) ** 2 for team in teams
    )
    model_mse = fmean(
        (team.actual_points - team.expected_points) ** 2 for team in teams
    )
    assert model_mse < 0.8 * baseline_mse


@pytest.mark.parametrize(
    "query, cut_off, answer, is_in_range",
    [
        (
            analyses.match_outcome_model,
            analyses.MATCH_FORECAST_CUT_OFF,
            "actual",
            "least(p_home, p_draw, p_away) > 0 AND abs(p_home + p_draw + p_away - 1) < 1e-9",
        ),
        (
            analyses.goals_model,
            analyses.MATCH_FORECAST_CUT_OFF,
            "actual_goals",
            "expected_goals > 0 AND expected_goals < double('inf')",
        ),
        (
            analyses.season_points_forecast,
            analyses.SEASON_FORECAST_CUT_OFF,
            "actual_points",
            "expected_points BETWEEN 0 AND 3 * remaining",
        ),
    ],
    ids=["outcomes", "goals", "points"],
)
def test_future_results_do_not_leak_into_forecast(
    spark, awkward_dir, tmp_path, query, cut_off, answer, is_in_range
):
    overrides = {
        "status": "FINISHED",
        "home_score": 0,
        "away_score": 9,
        "winner": "AWAY_TEAM",
    }
    modified_matches = [
        (
            match | overrides
            if match["utc_date"] and match["utc_date"] >= cut_off
            else match
        )
        for match in read_rows(awkward_dir, RAW_MATCHES)
    ]
    forecast_df = query(spark, awkward_dir).drop(answer)
    assert values(forecast_df.selectExpr(is_in_range).distinct()) == [(True,)]
    modified_forecast_df = query(
        spark, write_tables(tmp_path, raw_matches=modified_matches)
    ).drop(answer)
    assert values(modified_forecast_df) == [
        pytest.approx(row) for row in values(forecast_df)
    ]


def test_counts_points_before_and_after_cut_off(spark, tmp_path):
    cut_off = analyses.SEASON_FORECAST_CUT_OFF
    before_cut_off = cut_off.replace(month=3)
    matches = [
        make_finished_match(1, 1, 2, 1, 0, utc_date=before_cut_off),
        make_finished_match(2, 3, 1, 0, 0, utc_date=before_cut_off, status="POSTPONED"),
        make_finished_match(3, 1, 3, 1, 1, utc_date=cut_off),
        make_finished_match(4, 1, None, 2, 0, utc_date=cut_off, status="IN_PLAY"),
        make_finished_match(5, 1, 2, 1, 0),
    ]
    forecast_df = analyses.season_points_forecast(
        spark, write_tables(tmp_path, raw_matches=matches)
    )
    assert values(forecast_df.drop("expected_points")) == [("WC", 1, 1, 3, 2, 1)]


def test_outcome_model_does_not_overfit_random_results_or_home_only_team(spark):
    rng = random.Random(6)
    matches = [
        make_finished_match(
            n,
            0 if n % 3 == 0 else rng.randrange(1, 900),
            rng.randrange(900, 1800),
            *score
        )
        for n in range(6000)
        for score in rng.choices([(1, 0), (0, 0), (0, 1)], weights=[6, 2, 2])
    ]
    matches_df = make_df(spark, RAW_MATCHES, matches)
    forecast_df = OutcomeModel.fit(matches_df).predict(matches_df)
    min_p_home, max_p_home = forecast_df.selectExpr(
        "min(p_home)", "max(p_home)"
    ).first()
    assert 0.53 < min_p_home <= max_p_home < 0.67


def test_clusters_are_compact_and_teams_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    teams_pdf = analyses.team_clusters(spark, sample_dir).toPandas()
    features = teams_pdf[
        ["scored_per_match", "conceded_per_match", "draw_share"]
    ].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(teams_pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [
            scaled_features[teams_pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    nearest_cluster_ids = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == teams_pdf.cluster_id).mean() >= 0.98
    assert ((scaled_features - centroids[teams_pdf.cluster_id]) ** 2).sum() <= 0.55 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize("home_goals, clusters", [(1, 1), (3, 2)])
def test_handles_fewer_distinct_profiles_than_clusters(spark, home_goals, clusters):
    teams_df = team_clusters(
        make_df(spark, RAW_MATCHES, [make_finished_match(1, 1, 2, home_goals, 1)])
    )
    assert values(teams_df, "team_id", "played", "scored_per_match") == [
        (1, 1, home_goals),
        (2, 1, 1),
    ]
    assert teams_df.select("cluster_id").distinct().count() == clusters
