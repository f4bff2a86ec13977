WITH filled AS (
    SELECT * REPLACE (coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score)
    FROM raw_matches
)
SELECT * EXCLUDE (raw_payload, extracted_at) RENAME (id AS match_id, utc_date AS match_date),
       status IS NOT DISTINCT FROM 'FINISHED' AS is_finished,
       CASE winner WHEN 'HOME_TEAM' THEN home_team_name WHEN 'AWAY_TEAM' THEN away_team_name
                   WHEN 'DRAW' THEN 'DRAW' END AS winner_name,
       try(home_score + away_score) AS total_goals, extracted_at
FROM filled
