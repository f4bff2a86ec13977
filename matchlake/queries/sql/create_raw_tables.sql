WITH checked (table_name, column_count, id, is_too_long) AS (
    SELECT 'raw_matches', 20, id,
           length(competition_code) > 10 OR length(winner) > 20 OR length(status) > 30
           OR greatest(length(stage), length(group_name)) > 50
           OR greatest(length(competition_name), length(home_team_name), length(away_team_name))
              > 100
    FROM raw_matches
    UNION ALL
    SELECT 'raw_teams', 13, id,
           greatest(length(competition_code), length(tla)) > 10 OR length(short_name) > 50
           OR greatest(length(name), length(club_colors), length(venue)) > 100
    FROM raw_teams
    UNION ALL
    SELECT 'raw_standings', 18, id,
           length(competition_code) > 10 OR greatest(length(stage), length(group_name)) > 50
           OR length(team_name) > 100
    FROM raw_standings
    UNION ALL
    SELECT 'raw_scorers', 13, id,
           length(competition_code) > 10
           OR greatest(length(player_name), length(player_nationality), length(team_name)) > 100
    FROM raw_scorers
    UNION ALL
    SELECT 'extraction_log', 7, id,
           length(competition_code) > 10 OR length(status) > 20 OR length(endpoint) > 50
    FROM extraction_log
    UNION ALL
    VALUES ('raw_matches', 20, NULL, NULL), ('raw_teams', 13, NULL, NULL),
           ('raw_standings', 18, NULL, NULL), ('raw_scorers', 13, NULL, NULL),
           ('extraction_log', 7, NULL, NULL)
)
SELECT table_name, column_count, count(id) FILTER (is_too_long IS NOT TRUE) AS row_count,
       count(id) FILTER (is_too_long) AS rejected_rows,
       max(id) FILTER (is_too_long IS NOT TRUE) AS max_id
FROM checked
GROUP BY ALL
