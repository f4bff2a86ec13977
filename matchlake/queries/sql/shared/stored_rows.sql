-- Every stored row of the raw layer, with the id or the season by which a load replaces it.
SELECT 'raw_matches' AS table_name, competition_code, id AS key, extracted_at FROM raw_matches
UNION ALL SELECT 'raw_teams', competition_code, id, extracted_at FROM raw_teams
UNION ALL SELECT 'raw_standings', competition_code, season_id, extracted_at FROM raw_standings
UNION ALL SELECT 'raw_scorers', competition_code, season_id, extracted_at FROM raw_scorers
UNION ALL SELECT 'extraction_log', competition_code, NULL, extracted_at FROM extraction_log
