-- uses: finished_sides
SELECT competition_code, team_id,
       count(*) FILTER (at_home) AS home_played,
       sum(if(at_home, earned, 0))::BIGINT AS home_points,
       sum(if(at_home, scored, 0))::BIGINT AS home_goals_for,
       sum(if(at_home, conceded, 0))::BIGINT AS home_goals_against,
       count(*) FILTER (NOT at_home) AS away_played,
       sum(if(at_home, 0, earned))::BIGINT AS away_points,
       sum(if(at_home, 0, scored))::BIGINT AS away_goals_for,
       sum(if(at_home, 0, conceded))::BIGINT AS away_goals_against,
       home_points / nullif(home_played, 0) - away_points / nullif(away_played, 0) AS home_advantage
FROM (SELECT *, home_away = 'HOME' AS at_home FROM finished_sides)
WHERE team_id IS NOT NULL
GROUP BY competition_code, team_id
