-- uses: finished_sides
SELECT id AS match_id, competition_code, utc_date AS match_date, stage, group_name, matchday,
       team_id, team_name, opponent_id, opponent_name, scored AS goals_scored,
       conceded AS goals_conceded, home_away, result, earned AS points_earned
FROM finished_sides
