"""Determine which teams are mathematically qualified, eliminated or relegated.

Each team's final points lie between a lower bound (it loses every remaining match) and an upper
bound (it wins them all). Comparing these ranges is conservative: a status is never confirmed too
early. It may be confirmed late, because the ranges ignore that two teams with a head-to-head
fixture remaining cannot both win it.

Each team is assigned to one league or group table per season, the most frequent one among its
matches, and all its table matches count there. A match that might count but lacks the data to
confirm it only raises the upper bound.

Current points come from the published standings if every team's row covers its completed matches.
Otherwise they come from the stored results, minus any point deductions implied by the standings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.functions.expressions import last_by, named_exprs
from matchlake.functions.football import (
    DRAW_POINTS,
    HAS_WINNER,
    IS_TABLE_STAGE,
    WIN_POINTS,
)
from matchlake.operators.groups import estimate_max_group_size
from matchlake.operators.joins import join_aggregate
from matchlake.operators.sequences import RunningSum, Sequences
from matchlake.operators.sides import explode_match_sides
from matchlake.plans.integrity import overall_standings, deduplicate_fixtures
from matchlake.schemas import RESULT_COLUMNS, SEASON_KEY, SEASON_TEAM_KEY
from matchlake.sources.scratch import materialize

TABLE_KEY = (*SEASON_KEY, "stage", "group_name")
PLACE_COLUMNS = ("qualifying_places", "relegation_places")

_IS_OVER = "coalesce(upper(trim(status)) IN ('FINISHED', 'AWARDED'), false)"
_IS_DECIDED = f"({_IS_OVER} AND {HAS_WINNER})"


def qualification_status(
    raw_matches: DataFrame, raw_standings: DataFrame, season_places: DataFrame
) -> DataFrame:
    """Return one row per team in each league and cup group, with its best and worst possible rank.

    ``status`` is ``qualified`` if its worst rank qualifies, ``relegated`` if its best rank is a
    relegation place, ``eliminated`` if it can no longer qualify, and otherwise ``open``. Places come
    from the season's latest ``season_places`` row; without one, the status stays ``open``. Ties on
    points are broken by goal difference once both teams have finished; until then, either order
    is possible.
    """
    status = """CASE WHEN worst_rank <= qualifying_places THEN 'qualified'
                     WHEN best_rank <= qualifying_places THEN 'open'
                     WHEN best_rank > teams - relegation_places THEN 'relegated'
                     WHEN best_rank > qualifying_places THEN 'eliminated' ELSE 'open' END"""
    return team_outlooks(
        table_matches(raw_matches), raw_standings, season_places
    ).select(
        *TABLE_KEY,
        *("team_id", "points_from", "played", "remaining", "points", "max_points"),
        *("goal_difference", "teams", *PLACE_COLUMNS, "best_rank", "worst_rank"),
        *named_exprs(status=status),
    )


def table_matches(raw_matches: DataFrame) -> DataFrame:
    """Return matches that may count towards a table; ``is_placed`` flags those known to count.

    Knockout matches have neither a matchday nor a group, so when the stage is null, either one
    identifies a table match.
    """
    has_table_stage = (
        f"coalesce({IS_TABLE_STAGE}, matchday IS NOT NULL OR group_name IS NOT NULL)"
    )
    date_columns = ("utc_date", "season_start_date", "season_end_date")
    matches = deduplicate_fixtures(
        raw_matches.filter(f"coalesce({IS_TABLE_STAGE}, true)"),
        [
            "id",
            *TABLE_KEY,
            "matchday",
            *date_columns,
            "home_team_id",
            "away_team_id",
            *RESULT_COLUMNS,
        ],
    )
    flags = named_exprs(
        is_placed=f"{has_table_stage} AND competition_code IS NOT NULL AND season_id IS NOT NULL",
        is_remaining=f"NOT {_IS_OVER} AND NOT status <=> 'CANCELLED'",
    )
    return materialize(matches.select("*", *flags))


def team_outlooks(
    matches: DataFrame, raw_standings: DataFrame, season_places: DataFrame
) -> DataFrame:
    """Derive each team's table, record, point and rank ranges and places from ``table_matches``."""
    records = materialize(_records(matches.filter("is_placed")))
    unassigned_points = _max_unassigned_points(records, matches.filter("NOT is_placed"))
    enriched = records.join(unassigned_points, list(SEASON_TEAM_KEY), "left")
    ranges = _point_ranges(
        materialize(_with_published_standings(enriched, raw_standings))
    )
    latest_places = season_places.groupBy(*SEASON_KEY).agg(
        *named_exprs(ruling=last_by(PLACE_COLUMNS, ["id"]))
    )
    return _with_reachable_ranks(
        ranges, estimate_max_group_size(records, TABLE_KEY)
    ).join(latest_places.select(*SEASON_KEY, "ruling.*"), list(SEASON_KEY), "left")


def _records(matches: DataFrame) -> DataFrame:
    """Aggregate results per season and team; sides with a null team form one extra row per table."""
    in_group = "coalesce(stage = 'GROUP_STAGE', group_name IS NOT NULL)"
    group_name = f"if({in_group}, nullif(group_name, ''), NULL)"
    mostly_in_group = f"2 * count_if({in_group}) > count(*)"
    aggs = named_exprs(
        stage=f"if({mostly_in_group}, 'GROUP_STAGE', 'REGULAR_SEASON')",
        group_name=f"if({mostly_in_group}, mode({group_name}, true), NULL)",
        first_day="min(least(season_start_date, date(utc_date)))",
        last_day="max(greatest(season_end_date, date(utc_date)))",
        over=f"count_if({_IS_OVER})",
        without_result=f"count_if({_IS_OVER} AND NOT {HAS_WINNER})",
        remaining="count_if(is_remaining)",
        wins=f"count_if({_IS_OVER} AND result = 'WIN')",
        draws=f"count_if({_IS_OVER} AND result = 'DRAW')",
        losses=f"count_if({_IS_OVER} AND result = 'LOSS')",
        earned=f"sum(if({_IS_DECIDED}, points_earned, 0))",
        margin=f"sum(if({_IS_DECIDED}, bigint(goals_scored) - goals_conceded, 0))",
    )
    null_team_key = f"if(team_id IS NULL, struct({in_group}, {group_name}), NULL)"
    return (
        explode_match_sides(matches)
        .groupBy(*SEASON_TEAM_KEY, *named_exprs(unclaimed_in=null_team_key))
        .agg(*aggs)
        .drop("unclaimed_in")
    )


def _max_unassigned_points(
    records: DataFrame, unassigned_matches: DataFrame
) -> DataFrame:
    """Return each team's maximum points from matches missing a stage, competition or season.

    Such a match may belong to any of the team's seasons consistent with its non-null fields. The
    join key is the season id, falling back to the year, to limit fan-out across a team's seasons.
    """
    max_points = f"CASE WHEN {_IS_DECIDED} THEN points_earned ELSE {WIN_POINTS} END"
    unassigned_sides = explode_match_sides(
        unassigned_matches.filter("NOT status <=> 'CANCELLED'")
    ).select(
        "team_id",
        *named_exprs(
            clue="coalesce('season ' || season_id, 'year ' || year(utc_date), 'none')",
            stray_code="competition_code",
            stray_day="if(season_id IS NULL, date(utc_date), NULL)",
            at_most=max_points,
        ),
    )
    year_keys = (
        "transform(sequence(year(first_day), year(last_day)), y -> 'year ' || y)"
    )
    join_keys = f"explode(concat(array('season ' || season_id, 'none'), coalesce({year_keys}, array())))"
    return (
        records.select("*", *named_exprs(clue=join_keys))
        .join(unassigned_sides, ["team_id", "clue"])
        .filter("coalesce(stray_code = competition_code, true)")
        .filter("coalesce(stray_day BETWEEN first_day AND last_day, true)")
        .groupBy(*SEASON_TEAM_KEY)
        .agg(*named_exprs(doubtful="sum(at_most)"))
    )


def _with_published_standings(
    records: DataFrame, raw_standings: DataFrame
) -> DataFrame:
    stat_columns = ["played_games", "points", "goals_for", "goals_against"]
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in stat_columns)
    deducted_points = f"{WIN_POINTS}L * won + {DRAW_POINTS}L * draw - points"
    entry_exprs = [
        *stat_columns,
        f"{is_complete} AS is_whole",
        f"{deducted_points} AS docked",
    ]
    return records.join(
        overall_standings(raw_standings, entry_exprs), list(SEASON_TEAM_KEY), "left"
    )


def _point_ranges(records: DataFrame) -> DataFrame:
    """Compute each team's ``points`` and ``max_points``. A side with a null team may be any team."""
    is_fresh = "(entry.is_whole AND entry.played_games >= over) <=> true"
    all_fresh = f"bool_and(team_id IS NULL OR {is_fresh})"
    table_stats = records.groupBy(*TABLE_KEY).agg(
        *named_exprs(
            teams="count(team_id)",
            is_published=f"{all_fresh} AND sum(entry.played_games) >= sum(over)",
            unclaimed_over="sum(if(team_id IS NULL, over, 0))",
            unclaimed_remaining="sum(if(team_id IS NULL, remaining, 0))",
        )
    )
    points = "if(is_published, entry.points, earned - coalesce(entry.docked, 0))"
    missing_matches = "greatest(entry.played_games - over, unclaimed_over)"
    unknown_results = f"if(is_published, 0, without_result + {missing_matches})"
    unresolved_matches = f"(remaining + unclaimed_remaining + {unknown_results})"
    published_goal_diff = "bigint(entry.goals_for) - entry.goals_against"
    return join_aggregate(
        records.filter("team_id IS NOT NULL"), table_stats, TABLE_KEY
    ).select(
        *TABLE_KEY,
        *("team_id", "teams", "remaining", "wins", "draws", "losses"),
        *named_exprs(
            points_from="if(is_published, 'standings', 'matches')",
            played="if(is_published, entry.played_games, over)",
            points=points,
            max_points=f"{points} + {WIN_POINTS} * {unresolved_matches} + zeroifnull(doubtful)",
            goal_difference=f"if(is_published, {published_goal_diff}, margin)",
            is_final=f"{unresolved_matches} = 0 AND doubtful IS NULL",
        ),
    )


def _with_reachable_ranks(ranges: DataFrame, max_teams: int) -> DataFrame:
    """Add best and worst ranks with one sweep over each table's sorted bounds, avoiding a self-join.

    At best, a team ranks behind every team whose lower bound exceeds its upper bound. At worst, it
    ranks behind every other team whose upper bound reaches its lower bound.
    """

    def sort_key(points: str, fallback: str) -> str:
        tiebreaker = f"if(is_final, double(-goal_difference), double('{fallback}'))"
        return f"struct(-{points} AS points, {tiebreaker} AS goals)"

    bounds = ranges.selectExpr(
        "*",
        f"""stack(2, false, {sort_key("max_points", "-inf")}, true, {sort_key("points", "inf")})
            AS (is_floor, from_top)""",
    )
    return (
        Sequences.of(
            bounds, TABLE_KEY, ["from_top", "is_floor", "team_id"], 2 * max_teams
        )
        .measure(
            floors=RunningSum("int(is_floor)"), ceilings=RunningSum("int(NOT is_floor)")
        )
        .rows.groupBy(*ranges.columns)
        .agg(
            *named_exprs(
                best_rank="int(min(floors) + 1)", worst_rank="int(max(ceilings))"
            )
        )
    )
