"""Hand-computed tests for standings, team records and scorers: ties, nulls and boundaries."""

from datetime import datetime

from matchlake.plans import league_tables, players, teams
from matchlake.schemas import RAW_MATCHES, RAW_SCORERS, RAW_TEAMS
from tests.support import make_df, make_finished_match, values


def may_datetime(day, hour=0):
    return datetime(2026, 5, day, hour)


def make_matches_df(spark, *rows):
    return make_df(spark, RAW_MATCHES, rows)


def make_result_sequence_df(spark, results):
    """Build home matches for team 1 on consecutive days from a result string such as ``WDL?``."""
    winners = {"W": "HOME_TEAM", "D": "DRAW", "L": "AWAY_TEAM", "?": None}
    numbered_results = enumerate(results, start=1)
    return make_matches_df(
        spark,
        *(
            make_finished_match(
                n, 1, None, 1, 0, utc_date=may_datetime(n), winner=winners[r]
            )
            for n, r in numbered_results
        )
    )


def make_scorers_df(spark, *rows):
    rows_with_ids = (
        {"id": n, "competition_code": "WC", "season_id": 1} | r
        for n, r in enumerate(rows)
    )
    return make_df(spark, RAW_SCORERS, rows_with_ids)


def test_tied_teams_share_rank_regardless_of_goals_scored(spark):
    matches_df = make_matches_df(
        spark,
        make_finished_match(1, 1, 2, 1, 0),
        make_finished_match(2, 3, 4, 3, 2),
        make_finished_match(3, 4, None, 5, 0, winner=None),
    )
    standings_df = league_tables.season_tables(
        matches_df, make_df(spark, RAW_TEAMS, [{"id": 1, "name": "A"}])
    )
    assert values(
        standings_df, "team_id", "team_name", "played", "points", "table_rank"
    ) == [
        (1, "A", 1, 3, 1),
        (2, None, 1, 0, 4),
        (3, None, 1, 3, 1),
        (4, None, 2, 0, 3),
    ]


def test_matchday_tables_include_teams_before_their_first_match(spark):
    matches_df = make_matches_df(
        spark,
        make_finished_match(1, 1, 2, 1, 0, matchday=1),
        make_finished_match(2, 3, 1, 2, 0, matchday=4),
        make_finished_match(3, 2, 9, 9, 0),
    )
    standings_df = league_tables.tables_by_matchday(matches_df)
    assert values(
        standings_df, "matchday", "team_id", "played", "goal_difference", "table_rank"
    ) == [
        *[(1, 1, 1, 1, 1), (1, 2, 1, -1, 3), (1, 3, 0, 0, 2)],
        *[(4, 1, 2, -1, 2), (4, 2, 1, -1, 3), (4, 3, 1, 2, 1)],
    ]


def test_head_to_head_tiebreak_requires_equal_points_and_goal_difference(spark):
    group = {"stage": "GROUP_STAGE", "group_name": "A"}
    matches = (
        make_finished_match(home, home, away, 1, 0, **group)
        for home, away in [(2, 1), (1, 3), (4, 2)]
    )
    standings_df = league_tables.group_tables(make_matches_df(spark, *matches))
    expected = [(1, 3, 0, 3), (2, 3, 3, 2), (3, 0, 0, 4), (4, 3, 0, 1)]
    assert (
        values(standings_df, "team_id", "points", "mutual_points", "group_rank")
        == expected
    )


def test_rollup_does_not_treat_null_stage_as_subtotal_or_unplayed_match_as_draw(spark):
    matches_df = make_matches_df(
        spark,
        make_finished_match(1, 1, 2, 2, 1, stage=None),
        make_finished_match(2, 1, 2, 4, 4, status="TIMED", stage="FINAL"),
    )
    rollup_df = league_tables.competition_rollup(matches_df)
    assert values(
        rollup_df, "level", "stage", "match_count", "draws", "goals_per_match"
    ) == [
        ("competition", None, 2, 0, 3.0),
        ("season", None, 2, 0, 3.0),
        ("stage", None, 1, 0, 3.0),
        ("stage", "FINAL", 1, 0, None),
        ("total", None, 2, 0, 3.0),
    ]


def test_home_advantage_requires_home_and_away_matches(spark):
    matches_df = make_matches_df(
        spark,
        make_finished_match(1, 1, 2, 1, 0),
        make_finished_match(2, 1, 2, 0, 1),
        make_finished_match(3, None, 1, 2, 2),
    )
    assert values(teams.home_away_split(matches_df).drop("competition_code")) == [
        (1, 2, 3, 1, 1, 1, 1, 2, 2, 0.5),
        (2, 0, 0, 0, 0, 2, 3, 1, 1, None),
    ]


def test_last_meeting_uses_latest_non_null_date_then_highest_id(spark):
    matches_df = make_matches_df(
        spark,
        make_finished_match(1, 2, 1, 3, 0, utc_date=may_datetime(1)),
        make_finished_match(
            2,
            1,
            2,
            1,
            1,
            utc_date=may_datetime(1),
            winner="HOME_TEAM",
            competition_code=None,
        ),
        make_finished_match(3, 1, 2, 0, 0, winner=None),
        make_finished_match(4, 1, 1, 0, 0),
    )
    assert values(teams.head_to_head(matches_df)) == [
        (1, 2, 3, 1, 0, 1, 1, 4, 1, 2, may_datetime(1))
    ]


def test_form_uses_five_match_window_and_marks_missing_results(spark):
    form = values(
        teams.team_form(make_result_sequence_df(spark, "WD?LWW")),
        "match_id",
        "form",
        "form_points",
    )
    assert (form[0], *form[4:]) == ((1, "W", 3), (5, "WD?LW", 7), (6, "D?LWW", 7))


def test_missing_result_does_not_break_streak(spark):
    assert values(teams.team_streaks(make_result_sequence_df(spark, "LW?WDWLL?"))) == [
        (1, 7, 2, 4, 2, "LOSS", 2)
    ]


def test_preview_uses_strictly_earlier_matches_and_counts_calendar_days(spark):
    matches_df = make_matches_df(
        spark,
        make_finished_match(1, 2, 1, 0, 0, utc_date=may_datetime(1, 23)),
        make_finished_match(2, 1, 3, 0, 0, utc_date=may_datetime(1, 23)),
        make_finished_match(3, 1, 2, 0, 0, utc_date=may_datetime(2, 1)),
        make_finished_match(4, 1, 2, 0, 0, utc_date=may_datetime(2, 1), status="TIMED"),
        make_finished_match(
            5, None, 3, 0, 0, utc_date=may_datetime(1, 23), status="SCHEDULED"
        ),
    )
    previews_df = teams.fixture_previews(matches_df).drop(
        "match_date", "home_team_id", "away_team_id"
    )
    assert values(previews_df) == [(4, 2, 1, 1, 1, 1), (5, None, None, None, None, 0)]


def test_top_scorers_include_ties_for_fifth(spark):
    player_stats = [(1, 5, 0), (1, 4, None), (2, 8, 0), (3, 7, 0), (4, 6, 0)]
    player_stats += [(5, 5, 1), (6, 5, 1), (7, 5, 0)]
    rows = (dict(zip(["player_id", "goals", "assists"], row)) for row in player_stats)
    top_scorers_df = players.top_scorers(
        make_scorers_df(spark, *rows), make_df(spark, RAW_TEAMS, [])
    )
    expected = [(1, 9, 1), (2, 8, 2), (3, 7, 3), (4, 6, 4), (5, 5, 5), (6, 5, 5)]
    assert values(top_scorers_df, "player_id", "goals", "scorer_rank") == expected


def test_player_career_uses_latest_name_even_if_null(spark):
    scorers_df = make_scorers_df(
        spark,
        {"player_id": 1, "goals": 2, "penalties": 2, "team_id": 1, "player_name": "A"},
        {"player_id": 1, "goals": 3, "team_id": 1, "season_id": 2},
        {"player_id": 1, "goals": 3},
        {"player_id": 1, "goals": 9, "season_id": None, "player_name": "B"},
        {"player_id": 2, "player_name": "C"},
    )
    assert values(players.player_careers(scorers_df)) == [
        (1, None, None, 2, 1, 8, 0, 2, 5, 0.25),
        (2, "C", None, 1, 0, 0, 0, 0, 0, None),
    ]
