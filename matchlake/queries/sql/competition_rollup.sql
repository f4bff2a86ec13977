SELECT CASE grouping(competition_code, season_id, stage)
           WHEN 0 THEN 'stage' WHEN 1 THEN 'season' WHEN 3 THEN 'competition' ELSE 'total'
       END AS level,
       competition_code, season_id, stage, count(*) AS match_count,
       count(*) FILTER (is_over) AS finished,
       (coalesce(sum(home_score) FILTER (is_over), 0)
           + coalesce(sum(away_score) FILTER (is_over), 0))::BIGINT AS goals,
       count(*) FILTER (is_over AND winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (is_over AND winner = 'DRAW') AS draws,
       count(*) FILTER (is_over AND winner = 'AWAY_TEAM') AS away_wins,
       goals / nullif(finished, 0) AS goals_per_match
FROM (SELECT *, status = 'FINISHED' AS is_over FROM raw_matches)
GROUP BY ROLLUP (competition_code, season_id, stage)
