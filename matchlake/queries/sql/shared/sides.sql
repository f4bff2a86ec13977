-- Every match of any status from the point of view of each team.
WITH doubled AS (
    SELECT * EXCLUDE (raw_payload), 'HOME' AS home_away, home_team_id AS team_id,
           home_team_name AS team_name, away_team_id AS opponent_id,
           away_team_name AS opponent_name, coalesce(home_score, 0) AS scored,
           coalesce(away_score, 0) AS conceded
    FROM raw_matches
    UNION ALL
    SELECT * EXCLUDE (raw_payload), 'AWAY', away_team_id, away_team_name, home_team_id,
           home_team_name, coalesce(away_score, 0), coalesce(home_score, 0)
    FROM raw_matches
)
SELECT *,
       CASE WHEN winner = home_away || '_TEAM' THEN 'WIN' WHEN winner = 'DRAW' THEN 'DRAW'
            WHEN winner IN ('HOME_TEAM', 'AWAY_TEAM') THEN 'LOSS' END AS result,
       CASE result WHEN 'WIN' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS earned
FROM doubled
