-- uses: sides, finished_sides
WITH RECURSIVE reachable (team_id, reached_from) AS (
    SELECT team_id, team_id
    FROM (SELECT team_id FROM sides UNION SELECT id FROM raw_teams)
    WHERE team_id IS NOT NULL
    UNION
    SELECT opponent_id, reached_from
    FROM reachable JOIN (SELECT DISTINCT team_id, opponent_id FROM finished_sides) USING (team_id)
    WHERE opponent_id > reached_from
)
SELECT team_id, min(reached_from) AS component_id,
       count(*) OVER (PARTITION BY min(reached_from)) AS component_size
FROM reachable
GROUP BY team_id
