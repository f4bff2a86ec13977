"""Compare rating and graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from matchlake.operators.graphs import resolve_terminal_nodes, connected_components
from matchlake.operators.groups import SOLVER_ROWS_SETTING
from matchlake.plans.colley import colley_ratings
from matchlake.plans.elo import _apply_monthly_update, elo_ratings
from matchlake.schemas import RAW_MATCHES
from matchlake.sources.scratch import materialize
from tests.support import make_df, make_finished_match, read_rows, values

HOME_SCORE_BY_OUTCOME = {"HOME_TEAM": 1.0, "DRAW": 0.5, "AWAY_TEAM": 0.0}


@pytest.fixture(scope="module")
def matches(awkward_dir):
    """Return matches forming one large connected component of teams and a few small ones."""
    small_component_matches = [
        make_finished_match(
            1000 + n,
            200 + n % 4,
            300 + n % 4,
            n % 3,
            1,
            utc_date=datetime(2025, 1 + n % 3, 1),
        )
        for n in range(20)
    ]
    return read_rows(awkward_dir, RAW_MATCHES) + small_component_matches


def compute_reference_ratings(matches):
    for match in matches:
        home = match["home_team_id"]
        away = match["away_team_id"]
        score = HOME_SCORE_BY_OUTCOME.get(match["winner"])
        if (
            match["status"] == "FINISHED"
            and None not in (home, away, score)
            and home != away
        ):
            yield match, home, away, score
            yield match, away, home, 1 - score


def assert_close(df, key_length, expected):
    actual = {row[:key_length]: row[key_length:] for row in values(df)}
    assert actual == {
        key: pytest.approx(value, abs=1e-7) for key, value in expected.items()
    }


@pytest.mark.usefixtures("any_task_size")
def test_elo(spark, matches):
    games_by_month = defaultdict(lambda: defaultdict(list))
    for match, team, opponent, score in compute_reference_ratings(matches):
        if kick_off := match["utc_date"]:
            games_by_month[kick_off.year, kick_off.month][team].append(
                (opponent, score)
            )
    history = defaultdict(lambda: [1500.0])
    match_counts = Counter()
    for month in sorted(games_by_month):
        start_ratings = {team: history[team][-1] for team in games_by_month[month]}
        for team, games in games_by_month[month].items():
            gain = sum(
                s - 1 / (1 + 10 ** ((start_ratings[o] - start_ratings[team]) / 400))
                for o, s in games
            )
            history[team].append(start_ratings[team] + 200 * gain / max(len(games), 10))
            match_counts[team] += len(games)
    expected = {
        (team,): (ratings[-1], max(ratings), match_counts[team])
        for team, ratings in history.items()
    }
    assert_close(elo_ratings(make_df(spark, RAW_MATCHES, matches)), 1, expected)


def test_monthly_elo_update_for_large_component_avoids_broadcast(spark, capsys):
    initial_columns = (
        "id AS team_id",
        "1500D AS rating",
        "1500D AS peak_rating",
        "0L AS matches_rated",
    )
    win_df = spark.sql(
        "SELECT 0L AS team_id, 1L AS opponent_id, 1L AS played, 1D AS score"
    )
    ratings_df = _apply_monthly_update(
        materialize(spark.range(3).selectExpr(*initial_columns)), materialize(win_df)
    )
    assert sorted(ratings_df.collect()) == [
        (0, 1510, 1510, 1),
        (1, 1490, 1500, 1),
        (2, 1500, 1500, 0),
    ]
    ratings_df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("any_task_size")
def test_colley(spark, matches):
    games_by_season = defaultdict(lambda: defaultdict(list))
    for match, team, opponent, score in compute_reference_ratings(matches):
        if None not in (season := (match["competition_code"], match["season_id"])):
            games_by_season[season][team].append((opponent, score))
    expected = {}
    for season, games in games_by_season.items():
        pair_counts = np.array(
            [[sum(o == b for o, _ in games[a]) for b in games] for a in games]
        )
        match_counts = pair_counts.sum(axis=1)
        wins, losses = (
            np.array([sum(s == x for _, s in games[t]) for t in games]) for x in (1, 0)
        )
        ratings = np.linalg.solve(
            np.diag(2 + match_counts) - pair_counts, 1 + (wins - losses) / 2
        )
        for team, *row in zip(
            games,
            match_counts,
            wins,
            losses,
            ratings,
            pair_counts @ ratings / match_counts,
        ):
            expected[*season, team] = tuple(row)
    assert_close(colley_ratings(make_df(spark, RAW_MATCHES, matches)), 3, expected)


@pytest.mark.parametrize("links_per_task", [200, 10_000])
def test_connected_components_handles_long_chains_across_partitions(
    spark, links_per_task
):
    session = spark.newSession()
    session.conf.set(SOLVER_ROWS_SETTING, links_per_task)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(2).sample(range(-1000, 1000), 1200)
    chains = [nodes[:500], nodes[500:800]]
    star = nodes[800:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(star[0], node) for node in star] + [(None, 5000), (5001, 5001)]
    edges_df = session.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    expected = [
        (node, min(component))
        for component in (*chains, star)
        for node in component
        if node != min(component)
    ]
    assert values(connected_components(edges_df, "a", "b")) == sorted(expected)


def test_resolves_terminal_nodes_of_long_paths(spark):
    nodes_df = spark.range(70).selectExpr(
        "id", "if(id IN (60, 69), NULL, id + 1) next", "-id mark"
    )
    resolved_df = resolve_terminal_nodes(nodes_df, "id", "next", "mark")
    expected = [
        (n, end, end - n, -end) for n in range(70) for end in [60 if n <= 60 else 69]
    ]
    assert values(resolved_df, "id", "end.node", "end.steps", "end.mark") == expected
