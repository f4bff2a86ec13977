-- uses: finished_sides
WITH played AS (
    SELECT competition_code, season_id, team_id, count(*) AS match_played,
           sum(earned)::BIGINT AS match_points, sum(scored)::BIGINT AS match_goals_for,
           sum(conceded)::BIGINT AS match_goals_against
    FROM finished_sides
    WHERE stage IN ('REGULAR_SEASON', 'GROUP_STAGE')
    GROUP BY ALL
),
listed AS (
    FROM raw_standings QUALIFY id = min(id) OVER (PARTITION BY competition_code, season_id, team_id)
)
SELECT competition_code, season_id, team_id, match_played, match_points, match_goals_for,
       match_goals_against, played_games AS listed_played, points AS listed_points,
       goals_for AS listed_goals_for, goals_against AS listed_goals_against,
       CASE WHEN id IS NULL THEN 'only_matches' WHEN match_played IS NULL THEN 'only_standings'
            WHEN match_played = played_games AND match_points = points
             AND match_goals_for = goals_for AND match_goals_against = goals_against THEN 'equal'
            ELSE 'differs' END AS verdict
FROM played FULL JOIN listed USING (competition_code, season_id, team_id)
WHERE competition_code IS NOT NULL AND season_id IS NOT NULL AND team_id IS NOT NULL
