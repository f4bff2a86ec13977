-- uses: sides
WITH mentions AS (
    FROM (
        SELECT team_id, team_name, home_away AS place FROM sides
        UNION ALL SELECT team_id, team_name, 'standing' FROM raw_standings
        UNION ALL SELECT team_id, team_name, 'scorer' FROM raw_scorers
    )
    SELECT *, count(*) OVER (PARTITION BY team_id, team_name) AS frequency
    WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM raw_teams)
)
SELECT team_id, count(*) FILTER (place = 'HOME') AS home_matches,
       count(*) FILTER (place = 'AWAY') AS away_matches,
       count(*) FILTER (place = 'standing') AS standing_rows,
       count(*) FILTER (place = 'scorer') AS scorer_rows,
       any_value(team_name ORDER BY frequency DESC, team_name) AS likely_name
FROM mentions
GROUP BY team_id
