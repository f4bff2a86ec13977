SELECT id AS match_id, competition_code, season_id, status, utc_date AS match_date,
       (max(utc_date::DATE) FILTER (status = 'FINISHED') OVER season - utc_date::DATE)::INT
           AS days_overdue
FROM raw_matches
WHERE competition_code IS NOT NULL AND season_id IS NOT NULL
WINDOW season AS (PARTITION BY competition_code, season_id)
QUALIFY days_overdue > 0 AND status IN ('SCHEDULED', 'TIMED', 'LIVE', 'IN_PLAY', 'PAUSED')
