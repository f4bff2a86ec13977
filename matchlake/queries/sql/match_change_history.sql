-- uses: sightings
WITH starts AS (
    SELECT *, (utc_date, status, home_team_id, away_team_id, home_score, away_score, winner) AS s
    FROM sightings
    QUALIFY n = 1 OR s IS DISTINCT FROM lag(s) OVER (PARTITION BY match_id ORDER BY n)
)
SELECT match_id, (row_number() OVER versions)::INT AS version_no, utc_date, status, home_team_id,
       away_team_id, home_score, away_score, winner, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to, valid_to IS NULL AS is_current,
       coalesce(lead(n) OVER versions, total + 1) - n AS sightings
FROM starts
WINDOW versions AS (PARTITION BY match_id ORDER BY n)
