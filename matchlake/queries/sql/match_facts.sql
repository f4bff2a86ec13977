-- uses: stg_matches
WITH badges AS (SELECT id, tla, crest_url FROM raw_teams)
SELECT match_id, competition_code, competition_name, season_id, match_date, stage, group_name,
       matchday, status,
       home_team_id, home_team_name, home.tla AS home_team_tla, home.crest_url AS home_team_crest,
       away_team_id, away_team_name, away.tla AS away_team_tla, away.crest_url AS away_team_crest,
       home_score, away_score, total_goals, winner, winner_name, is_finished, extracted_at
FROM stg_matches
LEFT JOIN badges home ON home.id = home_team_id
LEFT JOIN badges away ON away.id = away_team_id
