-- uses: finished_sides
WITH records AS (
    SELECT s.competition_code, season_id, team_id, t.name AS team_name, count(*) AS played,
           count(*) FILTER (earned = 3) AS wins, count(*) FILTER (earned = 1) AS draws,
           count(result) FILTER (earned = 0) AS losses, sum(earned)::BIGINT AS points,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
           (sum(scored) - sum(conceded))::BIGINT AS goal_difference
    FROM finished_sides s LEFT JOIN raw_teams t ON t.id = team_id
    WHERE s.competition_code IS NOT NULL AND season_id IS NOT NULL AND team_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY competition_code, season_id
                        ORDER BY points DESC, goal_difference DESC))::INT AS table_rank
FROM records
