-- uses: finished_sides
WITH listed AS (
    SELECT competition_code, season_id, team_id, count(DISTINCT player_id) AS listed_players,
           coalesce(sum(goals), 0)::BIGINT AS listed_goals
    FROM raw_scorers
    WHERE COLUMNS(['competition_code', 'season_id', 'team_id']) IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT listed.*, coalesce(sum(scored), 0)::BIGINT AS match_goals
    FROM listed LEFT JOIN finished_sides USING (competition_code, season_id, team_id)
    GROUP BY ALL
)
SELECT *, listed_goals / nullif(match_goals, 0) AS listed_share,
       listed_goals > match_goals AS exceeds
FROM compared
