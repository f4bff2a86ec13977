-- uses: finished_sides
WITH played AS (
    SELECT competition_code, season_id, matchday AS played_on, team_id, earned,
           scored::BIGINT - conceded AS margin
    FROM finished_sides
    WHERE COLUMNS(['competition_code', 'season_id', 'matchday', 'team_id']) IS NOT NULL
),
totals AS (
    SELECT competition_code, season_id, matchday, team_id,
           count(*) FILTER (played_on <= matchday) AS played,
           sum(if(played_on <= matchday, earned, 0))::BIGINT AS points,
           sum(if(played_on <= matchday, margin, 0))::BIGINT AS goal_difference
    FROM (SELECT DISTINCT competition_code, season_id, played_on AS matchday FROM played)
    JOIN played USING (competition_code, season_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY competition_code, season_id, matchday
                        ORDER BY points DESC, goal_difference DESC))::INT AS table_rank
FROM totals
