-- uses: finished_sides
SELECT team_id, team_name, count(*) AS matches_played, count(*) FILTER (earned = 3) AS wins,
       count(*) FILTER (earned = 1) AS draws, count(result) - wins - draws AS losses,
       3 * wins + draws AS total_points, sum(scored)::BIGINT AS goals_scored,
       sum(conceded)::BIGINT AS goals_conceded, goals_scored - goals_conceded AS goal_difference,
       round(100 * goals_scored / matches_played) / 100 AS avg_goals_scored,
       round(100 * goals_conceded / matches_played) / 100 AS avg_goals_conceded,
       max(utc_date) AS last_match_date, tla, crest_url
FROM finished_sides s LEFT JOIN raw_teams ON raw_teams.id = team_id
WHERE s.competition_code = 'WC'
GROUP BY team_id, team_name, tla, crest_url
