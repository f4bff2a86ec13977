-- uses: sightings
WITH finals AS (
    SELECT * EXCLUDE (n), row_number() OVER (PARTITION BY match_id ORDER BY n) AS n,
           CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS home_points,
           CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS away_points
    FROM sightings
    WHERE status = 'FINISHED'
)
SELECT b.feed_id, b.match_id, b.competition_code, b.fetched_at AS corrected_at,
       a.home_score AS old_home_score, a.away_score AS old_away_score, a.winner AS old_winner,
       b.home_score AS new_home_score, b.away_score AS new_away_score, b.winner AS new_winner,
       b.home_points - a.home_points AS home_points_change,
       b.away_points - a.away_points AS away_points_change
FROM finals a JOIN finals b ON a.match_id = b.match_id AND a.n + 1 = b.n
WHERE (a.home_score, a.away_score, a.winner) IS DISTINCT FROM (b.home_score, b.away_score, b.winner)
