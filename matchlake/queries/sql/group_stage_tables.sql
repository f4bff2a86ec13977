-- uses: finished_sides
WITH played AS (
    FROM finished_sides
    WHERE stage = 'GROUP_STAGE' AND team_id IS NOT NULL AND opponent_id IS NOT NULL
      AND COLUMNS(['competition_code', 'season_id', 'group_name']) IS NOT NULL
),
records AS (
    SELECT competition_code, season_id, group_name, team_id, count(*) AS played,
           sum(earned)::BIGINT AS points, (sum(scored) - sum(conceded))::BIGINT AS goal_difference,
           sum(scored)::BIGINT AS goals_for
    FROM played
    GROUP BY ALL
),
tables AS (
    SELECT *, (
        SELECT coalesce(sum(earned), 0)::BIGINT
        FROM played p JOIN records rival USING (competition_code, season_id, group_name)
        WHERE p.competition_code = r.competition_code AND p.season_id = r.season_id
          AND p.group_name = r.group_name AND p.team_id = r.team_id
          AND rival.team_id = p.opponent_id AND rival.team_id <> r.team_id
          AND rival.points = r.points AND rival.goal_difference = r.goal_difference
    ) AS mutual_points
    FROM records r
)
SELECT *, (rank() OVER (
    PARTITION BY competition_code, season_id, group_name
    ORDER BY points DESC, goal_difference DESC, mutual_points DESC))::INT AS group_rank
FROM tables
