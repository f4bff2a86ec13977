"""Team and head-to-head statistics across seasons and competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.functions.football import IS_FINISHED, IS_UPCOMING, result_expr
from matchlake.operators import sides
from matchlake.operators.sequences import (
    NearestNonNull,
    RunningSum,
    Sequences,
    TrailingValues,
)

FORM_LENGTH = 5

# If a team appears on both sides of a match, its home row sorts first.
_SIDE_ORDER = ("utc_date", "id", "is_away")


def home_away_split(raw_matches: DataFrame) -> DataFrame:
    """Aggregate home and away results by competition and team, with the points-per-match difference."""
    metrics = {
        "played": "1",
        "points": "points_earned",
        "goals_for": "goals_scored",
        "goals_against": "goals_conceded",
    }
    agg_exprs = {
        f"{side.lower()}_{name}": f"sum(if(home_away = '{side}', {expr}, 0))"
        for side in ("HOME", "AWAY")
        for name, expr in metrics.items()
    }
    advantage_expr = (
        "try_divide(home_points, home_played) - try_divide(away_points, away_played)"
    )
    return (
        sides.finished_sides(raw_matches)
        .filter("team_id IS NOT NULL")
        .groupBy("competition_code", "team_id")
        .agg(*named_exprs(**agg_exprs))
        .select("*", *named_exprs(home_advantage=advantage_expr))
    )


def head_to_head(raw_matches: DataFrame) -> DataFrame:
    """Aggregate all finished matches by team pair; ``team_a`` has the smaller id."""
    a_is_home = "home_team_id < away_team_id"
    meetings_df = raw_matches.filter(
        f"{IS_FINISHED} AND home_team_id != away_team_id"
    ).select(
        "*",
        *named_exprs(
            team_a="least(home_team_id, away_team_id)",
            team_b="greatest(home_team_id, away_team_id)",
            result=result_expr(a_is_home),
        ),
    )
    return meetings_df.groupBy("team_a", "team_b").agg(
        *named_exprs(
            meetings=sides.PLAYED,
            a_wins=sides.WINS,
            draws=sides.DRAWS,
            b_wins=sides.LOSSES,
            a_goals=f"sum(coalesce(if({a_is_home}, home_score, away_score), 0))",
            b_goals=f"sum(coalesce(if({a_is_home}, away_score, home_score), 0))",
            competitions="count(DISTINCT competition_code)",
            last_match_id="max(struct(utc_date, id)).id",
            last_match_date="max(utc_date)",
        )
    )


def team_form(raw_matches: DataFrame, window_size: int = FORM_LENGTH) -> DataFrame:
    """Compute each team's rolling form (result letters, points, goals) after every finished match."""
    sides_df = sides.finished_sides(raw_matches)
    letter_expr = "coalesce(left(result, 1), '?') AS letter"
    side_struct = f"struct({letter_expr}, points_earned, goals_scored, goals_conceded)"

    def rolling_sum_expr(column: str) -> str:
        return " + ".join(
            f"coalesce(get(recent, {i}).{column}, 0L)" for i in range(window_size)
        )

    return (
        _sequence_team_matches(sides_df)
        .measure(recent=TrailingValues(side_struct, window_size))
        .rows.select(
            *named_exprs(
                match_id="id",
                home_away="if(is_away, 'AWAY', 'HOME')",
                team_id="team_id",
                match_date="utc_date",
                form="array_join(recent.letter, '')",
                form_points=rolling_sum_expr("points_earned"),
                form_goals_for=rolling_sum_expr("goals_scored"),
                form_goals_against=rolling_sum_expr("goals_conceded"),
            )
        )
    )


def team_streaks(raw_matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak."""
    results_df = sides.finished_sides(raw_matches).filter("result IS NOT NULL")
    # Streak length is the current row number minus that of the last streak-breaking match.
    break_conditions = {
        "wins": "result != 'WIN'",
        "unbeaten": "result = 'LOSS'",
        "losses": "result != 'LOSS'",
        "draws": "result != 'DRAW'",
    }
    breaks = {
        name: NearestNonNull(f"if({cond}, place, NULL)")
        for name, cond in break_conditions.items()
    }
    lengths = {name: f"place - coalesce({name}, 0)" for name in break_conditions}
    current_length = (
        f"greatest({lengths['wins']}, {lengths['draws']}, {lengths['losses']})"
    )
    return (
        _sequence_team_matches(results_df)
        .measure(place=RunningSum("1"))
        .measure(**breaks)
        .rows.groupBy("team_id")
        .agg(
            *named_exprs(
                played=sides.PLAYED,
                longest_wins=f"max({lengths['wins']})",
                longest_unbeaten=f"max({lengths['unbeaten']})",
                longest_losses=f"max({lengths['losses']})",
                current_result="max_by(result, place)",
                current_length=f"max_by({current_length}, place)",
            )
        )
    )


def fixture_previews(raw_matches: DataFrame) -> DataFrame:
    """Return upcoming fixtures with each side's last finished match, rest days and prior meetings.

    This as-of lookup avoids a join. Each match is expanded into three timelines (home team, away
    team and team pair), and each fixture takes its values from the preceding rows in them.
    """
    matches_df = raw_matches.filter(
        f"utc_date IS NOT NULL AND ({IS_FINISHED} OR {IS_UPCOMING})"
    )
    has_teams = "home_team_id IS NOT NULL AND away_team_id IS NOT NULL"
    # If either team id is null, key the pair timeline by match id so the match is not dropped.
    timelines_df = matches_df.selectExpr(
        "id",
        "utc_date",
        "home_team_id",
        "away_team_id",
        f"{IS_FINISHED} AS is_finished",
        f"""stack(3,
            'home', 'team', home_team_id, 0L,
            'away', 'team', away_team_id, 0L,
            'pair', if({has_teams}, 'pair', 'match'),
                    if({has_teams}, least(home_team_id, away_team_id), id),
                    if({has_teams}, greatest(home_team_id, away_team_id), 0L))
            AS (role, timeline, first_id, second_id)""",
    ).filter("first_id IS NOT NULL")

    def max_for_role(role: str, expr: str) -> str:
        return f"max({expr}) FILTER (WHERE role = '{role}')"

    rest_days_expr = "datediff(date(utc_date), date(last_match.utc_date))"
    # Upcoming fixtures sort first on kick-off ties, so only strictly earlier matches are counted.
    order_columns = ["utc_date", "is_finished", "id", "role"]
    return (
        Sequences.of(timelines_df, ["timeline", "first_id", "second_id"], order_columns)
        .measure(
            last_match=NearestNonNull("if(is_finished, struct(id, utc_date), NULL)"),
            finished=RunningSum("int(is_finished)"),
        )
        .rows.filter("NOT is_finished")
        .groupBy(
            *named_exprs(match_id="id", match_date="utc_date"),
            "home_team_id",
            "away_team_id",
        )
        .agg(
            *named_exprs(
                home_last_match_id=max_for_role("home", "last_match.id"),
                home_rest_days=max_for_role("home", rest_days_expr),
                away_last_match_id=max_for_role("away", "last_match.id"),
                away_rest_days=max_for_role("away", rest_days_expr),
                previous_meetings=max_for_role("pair", "finished"),
            )
        )
    )


def _sequence_team_matches(sides_df: DataFrame) -> Sequences:
    valid_df = sides_df.dropna(subset=["team_id", "utc_date"]).select(
        "team_id",
        "utc_date",
        "id",
        *named_exprs(is_away="home_away = 'AWAY'"),
        "result",
        "points_earned",
        "goals_scored",
        "goals_conceded",
    )
    return Sequences.of(valid_df, ["team_id"], _SIDE_ORDER)
