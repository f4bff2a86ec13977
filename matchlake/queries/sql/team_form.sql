-- uses: finished_sides
SELECT id AS match_id, home_away, team_id, utc_date AS match_date,
       string_agg(coalesce(result[1], '?'), '') OVER recent AS form,
       (sum(earned) OVER recent)::BIGINT AS form_points,
       (sum(scored) OVER recent)::BIGINT AS form_goals_for,
       (sum(conceded) OVER recent)::BIGINT AS form_goals_against
FROM finished_sides
WHERE team_id IS NOT NULL AND utc_date IS NOT NULL
WINDOW recent AS (PARTITION BY team_id ORDER BY utc_date, id, home_away DESC ROWS 4 PRECEDING)
