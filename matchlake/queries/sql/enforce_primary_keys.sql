WITH offers AS (
    SELECT 'raw_matches' AS table_name, match_id AS id, feed_id,
           match_id IN (SELECT id FROM raw_matches) AS is_stored,
           length(competition_code) > 10 OR length(winner) > 20 OR length(status) > 30
           OR greatest(length(stage), length(group_name)) > 50
           OR greatest(length(competition_name), length(home_team_name), length(away_team_name))
              > 100 AS is_long
    FROM match_feed
    UNION
    SELECT 'raw_teams', team_id, feed_id, team_id IN (SELECT id FROM raw_teams),
           greatest(length(competition_code), length(tla)) > 10 OR length(short_name) > 50
           OR greatest(length(name), length(club_colors), length(venue)) > 100
    FROM team_feed
),
outcomes AS (
    SELECT table_name, id, is_stored, count(*) AS offered_rows,
           CASE WHEN count(*) > 1 THEN 'repeated_id' WHEN is_stored THEN 'stored_id'
                WHEN bool_or(is_long) THEN 'too_long' ELSE 'taken' END AS outcome
    FROM offers
    GROUP BY table_name, id, is_stored
)
SELECT table_name, id, offered_rows, outcome,
       (is_stored OR outcome = 'taken')::BIGINT AS stored_rows,
       if(outcome = 'taken', 0, offered_rows) AS quarantined_rows
FROM outcomes
