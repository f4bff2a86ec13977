import random
from collections import Counter
from datetime import datetime
from itertools import combinations, count, product

import pytest

from matchlake.plans.qualification import qualification_status
from matchlake.schemas import RAW_MATCHES, RAW_STANDINGS, SEASON_PLACES
from tests.support import make_df, make_finished_match, values

UNPLAYED = {"status": "TIMED", "winner": None}


def compute_qualification_status(spark, matches, standings=(), rulings=((2, 0),)):
    """Run qualification_status. Rulings are (qualifying, relegation) places; the last applies."""
    places = [
        make_standings_row(
            ruling_id, qualifying_places=qualifying, relegation_places=relegated
        )
        for ruling_id, (qualifying, relegated) in enumerate(rulings)
    ]
    tables = {RAW_MATCHES: matches, RAW_STANDINGS: standings, SEASON_PLACES: places}
    return qualification_status(*(make_df(spark, *table) for table in tables.items()))


def make_round_robin_matches(teams, **columns):
    """Build a single round robin in which the team with the lower ID wins each match 1-0."""
    pairs = combinations(range(1, teams + 1), 2)
    return [
        make_finished_match(n, home, away, 1, 0, **columns)
        for n, (home, away) in enumerate(pairs)
    ]


def test_finished_league_assigns_final_status_to_every_team(spark):
    status_df = compute_qualification_status(
        spark, make_round_robin_matches(4), rulings=[(3, 0), (1, 1)]
    )
    assert values(status_df, "team_id", "best_rank", "worst_rank", "status") == [
        (1, 1, 1, "qualified"),
        (2, 2, 2, "eliminated"),
        (3, 3, 3, "eliminated"),
        (4, 4, 4, "relegated"),
    ]


def test_second_place_in_group_is_open_until_deciding_match_is_played(spark):
    matches = make_round_robin_matches(4, stage="GROUP_STAGE", group_name="A")
    matches[3] |= UNPLAYED
    assert values(
        compute_qualification_status(spark, matches),
        "team_id",
        "points",
        "max_points",
        "status",
    ) == [
        (1, 9, 9, "qualified"),
        (2, 3, 6, "open"),
        (3, 3, 6, "open"),
        (4, 0, 0, "eliminated"),
    ]


def make_standings_row(team_id, **columns):
    return {
        "id": team_id,
        "competition_code": "WC",
        "season_id": 1,
        "team_id": team_id,
        **columns,
    }


def test_applies_point_deductions_and_ignores_cancelled_and_duplicate_matches(spark):
    duplicates = [
        make_finished_match(match_id, 1, 2, 1, 0, utc_date=datetime(2026, 5, 1))
        for match_id in (1, 2)
    ]
    matches = [
        *duplicates,
        make_finished_match(9, 1, 2, 0, 0, status="CANCELLED", winner=None),
    ]
    status_df = compute_qualification_status(
        spark, matches, [make_standings_row(1, won=1, draw=0, points=-1)]
    )
    assert values(
        status_df, "team_id", "points_from", "remaining", "points", "best_rank"
    ) == [
        (1, "matches", 0, -1, 2),
        (2, "matches", 0, 0, 1),
    ]


@pytest.mark.parametrize(
    "games, expected",
    [(1, [("standings", 1, 1), ("standings", 2, 2)]), (0, [("matches", 1, 2)] * 2)],
    ids=["current", "lagging"],
)
def test_missing_result_falls_back_to_standings_only_when_current(
    spark, games, expected
):
    counts = {"played_games": games, "goals_for": 0, "goals_against": 0}
    standings = [
        make_standings_row(1, points=3 * games, **counts),
        make_standings_row(2, points=0, **counts),
    ]
    status_df = compute_qualification_status(
        spark, [make_finished_match(1, 1, 2, 0, 0, winner=None)], standings
    )
    assert values(status_df, "points_from", "best_rank", "worst_rank") == expected


def test_fixture_with_null_team_counts_toward_best_rank_of_any_team(spark):
    matches = [
        *make_round_robin_matches(2),
        make_finished_match(9, None, 1, 0, 0, **UNPLAYED),
    ]
    assert values(
        compute_qualification_status(spark, matches), "team_id", "best_rank"
    ) == [(1, 1), (2, 1)]


def test_latest_ruling_applies_even_with_null_places(spark):
    status_df = compute_qualification_status(
        spark, make_round_robin_matches(2), rulings=[(1, 1), (None, None)]
    )
    assert values(status_df, "status") == [("open",), ("open",)]


GROUP = {"stage": "GROUP_STAGE", "group_name": "A"}


@pytest.mark.parametrize(
    "usual, odd",
    [
        ({}, {"stage": None, "matchday": 3}),
        ({}, {"group_name": ""}),
        (GROUP, {"group_name": None}),
        (GROUP, {"stage": None}),
    ],
    ids=["null stage", "stray group name", "null group", "group without stage"],
)
def test_match_with_missing_stage_or_group_counts_in_team_standings(spark, usual, odd):
    *other_matches, deciding_match = make_round_robin_matches(4, **usual)
    status_df = compute_qualification_status(
        spark, [*other_matches, deciding_match | odd], rulings=[(1, 1)]
    ).filter("team_id > 2")
    expected = [(3, 4, 3, "eliminated"), (4, 4, 0, "relegated")]
    assert values(status_df, "team_id", "teams", "points", "status") == expected


@pytest.mark.parametrize(
    "odd, status",
    [
        ({"stage": None}, "eliminated"),
        ({"competition_code": None}, "eliminated"),
        ({"season_id": None}, "eliminated"),
        ({"season_id": None, "utc_date": datetime(2026, 9, 1)}, "relegated"),
        ({"stage": "FINAL"}, "relegated"),
    ],
)
def test_team_is_not_relegated_while_unassigned_match_could_change_outcome(
    spark, odd, status
):
    kick_off = datetime(2026, 5, 1)
    matches = [
        *make_round_robin_matches(4, utc_date=kick_off),
        make_finished_match(99, 4, 3, 5, 0, utc_date=kick_off) | odd,
    ]
    status_df = compute_qualification_status(spark, matches, rulings=[(1, 1)])
    assert values(status_df.filter("team_id = 4"), "points", "status") == [(0, status)]


def test_stale_standings_row_is_detected_when_another_row_is_current(spark):
    goals = {"goals_for": 0, "goals_against": 0}
    standings = [
        make_standings_row(1, played_games=0, points=0, **goals),
        make_standings_row(2, played_games=4, points=1, **goals),
    ]
    matches = [make_finished_match(1, 1, 2, 1, 0), make_finished_match(2, 2, 1, 0, 1)]
    status_df = compute_qualification_status(
        spark, matches, standings, rulings=[(1, 0)]
    ).filter("team_id = 1")
    assert values(status_df, "points_from", "points", "best_rank") == [
        ("matches", 6, 1)
    ]


@pytest.mark.usefixtures("any_task_size")
def test_final_ranks_stay_within_predicted_bounds(spark):
    rng, match_ids = random.Random(4), count()
    matches_by_season = {
        season: [
            make_finished_match(
                next(match_ids),
                home,
                away,
                rng.randrange(3),
                rng.randrange(3),
                season_id=season,
            )
            for home, away in combinations(range(rng.choice([4, 12])), 2)
        ]
        for season in range(12)
    }
    for matches in matches_by_season.values():
        for match in rng.sample(matches, 3):
            match.update(UNPLAYED)
    status_df = compute_qualification_status(
        spark, [match for matches in matches_by_season.values() for match in matches]
    )
    rank_bounds = values(status_df, "season_id", "team_id", "best_rank", "worst_rank")
    assert any(best == worst for *_, best, worst in rank_bounds)

    for season, team, best, worst in rank_bounds:
        for scores in product([(30, 0), (1, 0), (0, 0), (0, 30)], repeat=3):
            standings = compute_final_standings(matches_by_season[season], iter(scores))
            assert best <= 1 + sum(
                record > standings[team] for record in standings.values()
            )
            assert worst >= sum(
                record >= standings[team] for record in standings.values()
            )


def compute_final_standings(matches, remaining_scores):
    points = Counter()
    goal_difference = Counter()
    goals_for = Counter()
    for match in matches:
        score = match["home_score"], match["away_score"]
        home, away = score if match["winner"] else next(remaining_scores)
        for side, scored, conceded in [("home", home, away), ("away", away, home)]:
            team = match[f"{side}_team_id"]
            points[team] += 3 * (scored > conceded) + (scored == conceded)
            goal_difference[team] += scored - conceded
            goals_for[team] += scored
    return {
        team: (points[team], goal_difference[team], goals_for[team]) for team in points
    }
