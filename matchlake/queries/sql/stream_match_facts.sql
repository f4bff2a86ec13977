-- uses: sightings
SELECT feed_id, match_id, s.competition_code, utc_date AS match_date, status,
       home_team_id, home.tla AS home_team_tla, home.crest_url AS home_team_crest,
       away_team_id, away.tla AS away_team_tla, away.crest_url AS away_team_crest,
       coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score,
       try(coalesce(home_score, 0) + coalesce(away_score, 0)) AS total_goals,
       CASE winner WHEN 'HOME_TEAM' THEN home_team_name WHEN 'AWAY_TEAM' THEN away_team_name
                   WHEN 'DRAW' THEN 'DRAW' END AS winner_name,
       status IS NOT DISTINCT FROM 'FINISHED' AS is_finished, fetched_at
FROM sightings s
LEFT JOIN raw_teams home ON home.id = home_team_id
LEFT JOIN raw_teams away ON away.id = away_team_id
