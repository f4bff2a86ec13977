-- uses: upsert_matches
WITH finished AS (
    FROM (
        SELECT *, -1 AS sign FROM raw_matches
        UNION ALL BY NAME
        SELECT *, 1 AS sign FROM upsert_matches
    )
    WHERE status = 'FINISHED'
),
sides (competition_code, team_id, sign, points, scored, conceded) AS (
    SELECT competition_code, home_team_id, sign::BIGINT,
           CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END,
           coalesce(home_score, 0), coalesce(away_score, 0)
    FROM finished
    UNION ALL
    SELECT competition_code, away_team_id, sign,
           CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END,
           coalesce(away_score, 0), coalesce(home_score, 0)
    FROM finished
)
SELECT competition_code, team_id, count(*) FILTER (sign = 1) AS matches_played,
       sum(if(sign = 1, points, 0))::BIGINT AS total_points,
       sum(if(sign = 1, scored, 0))::BIGINT AS goals_scored,
       sum(if(sign = 1, conceded, 0))::BIGINT AS goals_conceded,
       sum(sign)::BIGINT AS played_change, sum(sign * points)::BIGINT AS points_change
FROM sides
GROUP BY competition_code, team_id
HAVING played_change <> 0 OR points_change <> 0
    OR sum(sign * scored) <> 0 OR sum(sign * conceded) <> 0
