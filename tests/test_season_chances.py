"""Compare season simulations with exact probabilities from enumerating all fixture outcomes."""

import math
from collections import Counter
from itertools import product

import pytest

from matchlake.plans.season_chances import season_chances
from matchlake.queries import analyses
from matchlake.schemas import RAW_MATCHES, RAW_STANDINGS, SEASON_PLACES, SEASON_TEAM_KEY
from tests.support import make_df, make_finished_match, values

RESULTS = [
    (1, 2, 2, 0),
    (3, 4, 1, 1),
    (5, 6, 0, 1),
    (1, 3, 1, 0),
    (7, 8, 0, 0),
    (9, 10, 0, 9),
]
FIXTURES = [(2, 3), (4, 1), (6, 1), (5, None), (2, 5), (3, 6), (4, 6)]
TEAMS = range(1, 11)


def compute_exact_probabilities(qualifying, relegated):
    records = {team: Counter() for team in [*TEAMS, None]}
    goal_difference = Counter()
    for home, away, scored, conceded in RESULTS:
        for team, margin in ((home, scored - conceded), (away, conceded - scored)):
            records[team][3 if margin > 0 else int(margin == 0)] += 1
            goal_difference[team] += margin

    def get_outcome_probabilities(home, away):
        outcomes = [(3, 0), (1, 1), (0, 3)]
        weights = {(h, a): 1 + records[home][h] + records[away][a] for h, a in outcomes}
        return [
            (points, weight / sum(weights.values()))
            for points, weight in weights.items()
        ]

    probabilities = {team: [0, 0, 0] for team in TEAMS}
    for scenario in product(
        *(get_outcome_probabilities(*fixture) for fixture in FIXTURES)
    ):
        points = Counter(
            {team: sum(record.elements()) for team, record in records.items()}
        )
        for fixture, (match_points, _) in zip(FIXTURES, scenario):
            points.update(dict(zip(fixture, match_points)))
        standings = sorted(
            ((points[team], goal_difference[team]) for team in TEAMS), reverse=True
        )
        for team in TEAMS:
            ranks = [
                r
                for r, sort_key in enumerate(standings, 1)
                if sort_key == (points[team], goal_difference[team])
            ]
            for rank in ranks:
                for n, indicator in enumerate(
                    [rank == 1, rank <= qualifying, rank > 10 - relegated]
                ):
                    probabilities[team][n] += (
                        indicator * math.prod(p for _, p in scenario) / len(ranks)
                    )
    return probabilities


@pytest.mark.usefixtures("any_task_size")
def test_estimates_are_close_to_exact_probabilities(spark):
    matches = [make_finished_match(n, *result) for n, result in enumerate(RESULTS)]
    matches += [
        make_finished_match(20 + n, *f, 0, 0, status="TIMED")
        for n, f in enumerate(FIXTURES)
    ]
    ruling = {"id": 1, "competition_code": "WC", "season_id": 1}
    ruling |= {"qualifying_places": 3, "relegation_places": 2}
    places_df = make_df(spark, SEASON_PLACES, [ruling])
    tables = (
        make_df(spark, RAW_MATCHES, matches),
        make_df(spark, RAW_STANDINGS, []),
        places_df,
    )
    actual = values(
        season_chances(*tables), "team_id", "p_first", "p_qualified", "p_relegated"
    )
    expected = compute_exact_probabilities(qualifying=3, relegated=2)
    assert [team for team, *_ in actual] == list(TEAMS)
    for team, *probabilities in actual:
        assert probabilities == pytest.approx(expected[team], abs=0.02)
    assert sum(row[1] for row in actual) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_probabilities_match_qualification_status_and_are_deterministic(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    probabilities_df = analyses.season_simulation(spark, folder)
    status_df = analyses.qualification_status(spark, folder)
    rows = status_df.join(
        probabilities_df.drop("group_name"), list(SEASON_TEAM_KEY), "full"
    ).collect()
    p_first_totals = Counter()
    for row in rows:
        p_first_totals[
            row.competition_code, row.season_id, row.stage, row.group_name
        ] += row.p_first
        p_qualified_by_status = {"qualified": 1, "eliminated": 0, "relegated": 0}
        assert row.p_qualified == p_qualified_by_status.get(row.status, row.p_qualified)
        assert row.status != "relegated" or row.p_relegated == 1
        assert row.best_rank == 1 or row.p_first == 0
    assert list(p_first_totals.values()) == pytest.approx([1] * len(p_first_totals))
    assert values(probabilities_df) == values(analyses.season_simulation(spark, folder))
