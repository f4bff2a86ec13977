-- uses: finished_sides
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings,
       count(*) FILTER (earned = 3) AS a_wins, count(*) FILTER (earned = 1) AS draws,
       count(result) FILTER (earned = 0) AS b_wins, sum(scored)::BIGINT AS a_goals,
       sum(conceded)::BIGINT AS b_goals, count(DISTINCT competition_code) AS competitions,
       last(id ORDER BY utc_date NULLS FIRST, id) AS last_match_id, max(utc_date) AS last_match_date
FROM finished_sides
WHERE team_id < opponent_id
GROUP BY ALL
