-- uses: stg_scorers
SELECT * FROM stg_scorers WHERE COLUMNS(['competition_code', 'season_id', 'player_id']) IS NOT NULL
