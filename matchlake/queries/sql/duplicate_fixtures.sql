SELECT id AS match_id, competition_code, home_team_id, away_team_id, utc_date::DATE AS match_day,
       count(*) OVER fixture AS copies,
       first_value(id) OVER (fixture ORDER BY status IS DISTINCT FROM 'FINISHED',
                                              extracted_at DESC NULLS LAST, id) AS kept_match_id,
       id = kept_match_id AS is_kept
FROM raw_matches
WHERE COLUMNS(['competition_code', 'home_team_id', 'away_team_id', 'utc_date']) IS NOT NULL
WINDOW fixture AS (PARTITION BY competition_code, home_team_id, away_team_id, utc_date::DATE)
QUALIFY copies > 1
