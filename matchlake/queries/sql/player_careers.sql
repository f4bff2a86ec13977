-- uses: listed_scorers
SELECT player_id, last(player_name ORDER BY scorer_id) AS player_name,
       last(player_nationality ORDER BY scorer_id) AS player_nationality,
       count(DISTINCT (competition_code, season_id)) AS seasons, count(DISTINCT team_id) AS teams,
       sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
       sum(penalties)::BIGINT AS penalties, max(season_goals)::BIGINT AS best_season_goals,
       sum(penalties) / nullif(sum(goals), 0) AS penalty_share
FROM (
    SELECT *, sum(goals) OVER (PARTITION BY player_id, competition_code, season_id) AS season_goals
    FROM listed_scorers
)
GROUP BY player_id
