-- uses: listed_scorers
WITH players AS (
    SELECT competition_code, season_id, player_id,
           first(player_name ORDER BY s.goals DESC, scorer_id) AS player_name,
           first(team_id ORDER BY s.goals DESC, scorer_id) AS team_id,
           sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
           sum(penalties)::BIGINT AS penalties
    FROM listed_scorers s
    GROUP BY ALL
)
SELECT p.competition_code, season_id, player_id, player_name, team_id, tla, goals, assists,
       penalties, (rank() OVER (PARTITION BY p.competition_code, season_id
                                ORDER BY goals DESC, assists DESC))::INT AS scorer_rank
FROM players p LEFT JOIN raw_teams ON id = team_id
QUALIFY scorer_rank <= 5
