-- uses: sides, finished_sides
WITH previews AS (
    SELECT f.id, f.home_away, last(e.id ORDER BY e.utc_date, e.id) AS last_match_id,
           (f.utc_date::DATE - max(e.utc_date)::DATE)::INT AS rest_days,
           count(DISTINCT e.id) FILTER (e.opponent_id = f.opponent_id) AS meetings
    FROM sides f LEFT JOIN finished_sides e ON e.team_id = f.team_id AND e.utc_date < f.utc_date
    WHERE f.status IN ('SCHEDULED', 'TIMED') AND f.utc_date IS NOT NULL
    GROUP BY f.id, f.home_away, f.utc_date
)
SELECT m.id AS match_id, utc_date AS match_date, home_team_id, away_team_id,
       home.last_match_id AS home_last_match_id, home.rest_days AS home_rest_days,
       away.last_match_id AS away_last_match_id, away.rest_days AS away_rest_days,
       home.meetings AS previous_meetings
FROM raw_matches m
JOIN previews home ON home.id = m.id AND home.home_away = 'HOME'
JOIN previews away ON away.id = m.id AND away.home_away = 'AWAY'
