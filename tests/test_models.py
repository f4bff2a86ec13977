import pytest

from matchlake.operators.checks import (
    ChecksFailed,
    accepted_values,
    build_check_report,
    not_null,
    find_failing_rows,
    require_passed,
    unique,
)
from matchlake.plans import models
from matchlake.schemas import RAW_MATCHES, RAW_TEAMS
from tests.support import make_df, make_finished_match, values


def make_staged_matches_df(spark, *matches):
    return models.stage_matches(make_df(spark, RAW_MATCHES, matches))


def summary(spark, matches, competition_code="WC"):
    teams_df = models.stage_teams(make_df(spark, RAW_TEAMS, []))
    results_df = models.team_match_results(make_staged_matches_df(spark, *matches))
    return models.team_summary(results_df, teams_df, competition_code)


def test_unplayed_match_has_zero_scores_and_no_results(spark):
    matches_df = make_staged_matches_df(spark, {"id": 1, "status": "TIMED"}, {"id": 2})
    assert (
        values(matches_df, "home_score", "total_goals", "is_finished")
        == [(0, 0, False)] * 2
    )
    assert models.team_match_results(matches_df).isEmpty()


def test_results_are_derived_from_winner_not_score(spark):
    matches = [
        make_finished_match(1, 1, 2, 1, 1, winner="AWAY_TEAM"),
        make_finished_match(2, 1, 2, 3, 0, winner=None),
    ]
    results_df = models.team_match_results(make_staged_matches_df(spark, *matches))
    assert values(results_df, "match_id", "team_id", "result", "points_earned") == [
        (1, 1, "LOSS", 0),
        (1, 2, "WIN", 3),
        (2, 1, None, 0),
        (2, 2, None, 0),
    ]


@pytest.mark.parametrize(
    "goals, count, mean", [(23, 40, 0.58), (148, 299, 0.49), (-23, 40, -0.58)]
)
def test_means_are_rounded_once_half_away_from_zero(spark, goals, count, mean):
    matches = [
        make_finished_match(n, 1, 2, goals if n == 0 else 0, 0) for n in range(count)
    ]
    assert values(summary(spark, matches), "team_id", "avg_goals_scored") == [
        (1, mean),
        (2, 0.0),
    ]


def test_summary_is_sorted_by_standings_with_separate_rows_for_renamed_team(spark):
    matches = [
        make_finished_match(1, 1, 2, 1, 0, competition_code="CL", home_team_name="Old"),
        make_finished_match(2, 1, 3, 4, 0, competition_code="CL", home_team_name="New"),
        make_finished_match(3, 3, 2, 9, 0),
    ]
    ranked_teams = [
        (row.team_id, row.team_name) for row in summary(spark, matches, "CL").collect()
    ]
    assert ranked_teams == [(1, "New"), (1, "Old"), (2, None), (3, None)]


def test_republishing_overwrites_models_across_sessions(spark, warehouse):
    for match_count in (3, 1):
        matches = [
            make_finished_match(match_id, 1, 2, 1, 0) for match_id in range(match_count)
        ]
        warehouse.raw(RAW_MATCHES).overwrite(make_df(spark, RAW_MATCHES, matches))
        models.publish_models(warehouse)
    assert spark.table("match_facts").count() == 1
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(warehouse.database)
    for name in models.MODELS:
        assert reader_session.table(name).dtypes == spark.table(name).dtypes
        assert values(reader_session.table(name)) == values(spark.table(name))
    assert not warehouse.table("stg_matches").exists()
    assert values(models.describe_models(models.open_models(warehouse))) == [
        ("cup_team_summary", "marts", 2, 15),
        ("match_facts", "marts", 1, 24),
        ("stg_matches", "staging", 1, 22),
        ("stg_scorers", "staging", 0, 12),
        ("stg_standings", "staging", 0, 17),
        ("stg_teams", "staging", 0, 10),
        ("team_match_results", "intermediate", 2, 15),
    ]


def test_data_quality_checks_report_failures_per_rule(spark):
    words = [None, None, "it's", "it's", "it's", "odd", "odd", ""]
    tables = {
        "words": spark.createDataFrame(list(enumerate(words)), "id bigint, word string")
    }
    checks = [
        not_null("words", "word"),
        unique("words", "word"),
        accepted_values("words", "word", ["it's"]),
        unique("words", "id"),
    ]
    report_df = build_check_report(tables, checks)
    assert values(report_df, "column_name", "rule", "failures", "passed") == [
        ("id", "unique", 0, True),
        ("word", "accepted_values", 2, False),
        ("word", "not_null", 2, False),
        ("word", "unique", 2, False),
    ]
    failing_rows = values(
        find_failing_rows(tables, checks, {"words": "id"}), "rule", "row_id"
    )
    assert failing_rows == [
        *(("accepted_values", row_id) for row_id in (5, 6, 7)),
        *(("not_null", row_id) for row_id in (0, 1)),
        *(("unique", row_id) for row_id in (2, 3, 4, 5, 6)),
    ]
    with pytest.raises(ChecksFailed):
        require_passed(report_df)
    require_passed(build_check_report(tables, checks[-1:]))
