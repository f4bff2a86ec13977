"""League and group tables computed from the stored matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from matchlake.functions.expressions import named_exprs
from matchlake.functions.football import IS_FINISHED, MATCH_GOALS
from matchlake.operators import sides
from matchlake.operators.groups import estimate_max_group_size, max_group_rows
from matchlake.operators.numbering import rank_within
from matchlake.operators.sequences import RunningSum, Sequences
from matchlake.schemas import SEASON_KEY, SEASON_TEAM_KEY
from matchlake.sources.scratch import materialize

_TABLE_ORDER = ("points", "goal_difference")
_GROUP_KEY = (*SEASON_KEY, "group_name")
_MAX_GRID_SALTS = 64


def season_tables(raw_matches: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Rank each season's teams across all stages, grouping by id so a renamed team has one row."""
    team_matches = sides.finished_sides(raw_matches).dropna(subset=SEASON_TEAM_KEY)
    agg_exprs = {
        "played": sides.PLAYED,
        "wins": sides.WINS,
        "draws": sides.DRAWS,
        "losses": sides.LOSSES,
        "points": sides.POINTS,
        "goals_for": sides.GOALS_FOR,
        "goals_against": sides.GOALS_AGAINST,
        "goal_difference": sides.GOAL_DIFFERENCE,
    }
    team_stats = team_matches.groupBy(*SEASON_TEAM_KEY).agg(*named_exprs(**agg_exprs))
    max_group_size = estimate_max_group_size(team_matches, SEASON_KEY)
    return (
        rank_within(
            team_stats,
            SEASON_KEY,
            "team_id",
            _TABLE_ORDER,
            "table_rank",
            max_group_size,
        )
        .join(
            raw_teams.selectExpr("id AS team_id", "name AS team_name"),
            "team_id",
            "left",
        )
        .select(*SEASON_TEAM_KEY, "team_name", *agg_exprs, "table_rank")
    )


def tables_by_matchday(raw_matches: DataFrame) -> DataFrame:
    """Compute each season's standings after every matchday, including teams that did not play."""
    table_key = [*SEASON_KEY, "matchday"]
    row_key = [*SEASON_KEY, "matchday", "team_id"]
    team_matches = sides.finished_sides(raw_matches).dropna(subset=row_key)
    increments = team_matches.select(
        *row_key,
        *named_exprs(
            matches="1",
            gained="points_earned",
            margin="bigint(goals_scored) - goals_conceded",
        ),
    )
    # Salt the join key to spread the teams of a very large season across tasks.
    max_group_size = estimate_max_group_size(team_matches, SEASON_KEY)
    num_salts = min(
        1 + max_group_size // max_group_rows(raw_matches.sparkSession), _MAX_GRID_SALTS
    )
    teams = team_matches.select(
        *SEASON_TEAM_KEY, *named_exprs(salt=f"pmod(hash(team_id), {num_salts})")
    )
    exploded_salts = named_exprs(salt=f"explode(sequence(0, {num_salts - 1}))")
    grid = (
        team_matches.select(*table_key)
        .distinct()
        .select("*", *exploded_salts)
        .join(teams.distinct(), [*SEASON_KEY, "salt"])
        .select(*row_key, *named_exprs(matches="0", gained="0", margin="0L"))
    )
    per_matchday = (
        grid.unionByName(increments)
        .groupBy(*row_key)
        .agg(
            *named_exprs(
                matches="sum(matches)", gained="sum(gained)", margin="sum(margin)"
            )
        )
    )
    running_totals = (
        Sequences.of(per_matchday, SEASON_TEAM_KEY, ["matchday"], max_group_size)
        .measure(
            played=RunningSum("matches"),
            points=RunningSum("gained"),
            goal_difference=RunningSum("margin"),
        )
        .rows.select(*row_key, "played", *_TABLE_ORDER)
    )
    return rank_within(
        running_totals, table_key, "team_id", _TABLE_ORDER, "table_rank", max_group_size
    )


def group_tables(raw_matches: DataFrame) -> DataFrame:
    """Compute cup group standings, using head-to-head points as the tiebreaker."""
    group_team_key = [*_GROUP_KEY, "team_id"]
    team_matches = sides.finished_sides(
        raw_matches.filter("stage = 'GROUP_STAGE'").dropna(
            subset=[*_GROUP_KEY, "home_team_id", "away_team_id"]
        )
    )
    agg_exprs = {
        "played": sides.PLAYED,
        "points": sides.POINTS,
        "goal_difference": sides.GOAL_DIFFERENCE,
        "goals_for": sides.GOALS_FOR,
    }
    team_stats = materialize(
        team_matches.groupBy(*group_team_key).agg(*named_exprs(**agg_exprs))
    )
    standing = "struct(points, goal_difference)"
    opponents = team_stats.select(
        *_GROUP_KEY, *named_exprs(opponent_id="team_id", opponent=standing)
    )
    is_tied_opponent = f"opponent_id != team_id AND opponent = {standing}"
    tables = (
        team_matches.join(team_stats, group_team_key)
        .join(opponents, [*_GROUP_KEY, "opponent_id"])
        .groupBy(*group_team_key, *agg_exprs)
        .agg(
            *named_exprs(mutual_points=f"sum(if({is_tied_opponent}, points_earned, 0))")
        )
    )
    order_by = [*_TABLE_ORDER, "mutual_points"]
    max_group_size = estimate_max_group_size(team_stats, _GROUP_KEY)
    return rank_within(
        tables, _GROUP_KEY, "team_id", order_by, "group_rank", max_group_size
    )


def competition_rollup(raw_matches: DataFrame) -> DataFrame:
    """Aggregate matches, goals and outcomes by stage, season and competition, with a grand total.

    Higher levels are rolled up from the stage totals, so the matches are aggregated only once.
    """
    dimensions = [*SEASON_KEY, "stage"]
    measures = {
        "match_count": "count(*)",
        "finished": f"count_if({IS_FINISHED})",
        "goals": f"sum(if({IS_FINISHED}, {MATCH_GOALS}, 0))",
        "home_wins": f"count_if({IS_FINISHED} AND winner = 'HOME_TEAM')",
        "draws": f"count_if({IS_FINISHED} AND winner = 'DRAW')",
        "away_wins": f"count_if({IS_FINISHED} AND winner = 'AWAY_TEAM')",
    }
    rollup_levels_expr = """stack(4,
        'stage', competition_code, season_id, stage,
        'season', competition_code, season_id, NULL,
        'competition', competition_code, NULL, NULL,
        'total', NULL, NULL, NULL) AS (level, competition_code, season_id, stage)"""
    # Unlike ``rollup``, this produces a grand total row even when there are no matches.
    zero_total = raw_matches.sparkSession.range(1, numPartitions=1).select(
        *named_exprs(level="'total'", **dict.fromkeys(measures, "0L"))
    )
    return (
        raw_matches.groupBy(*dimensions)
        .agg(*named_exprs(**measures))
        .selectExpr(rollup_levels_expr, *measures)
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(*named_exprs(**{measure: f"sum({measure})" for measure in measures}))
        .withColumn("goals_per_match", try_divide("goals", "finished"))
    )
