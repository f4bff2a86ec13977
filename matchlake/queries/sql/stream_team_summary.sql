-- uses: sightings
WITH finished AS (
    SELECT a.competition_code, a.home_team_id, a.away_team_id, b.home_score, b.away_score, b.winner
    FROM sightings a JOIN sightings b USING (match_id)
    WHERE a.n = 1 AND b.n = b.total AND b.status = 'FINISHED'
),
sides (competition_code, team_id, scored, conceded, won, drew, lost) AS (
    SELECT competition_code, home_team_id, home_score, away_score,
           winner = 'HOME_TEAM', winner = 'DRAW', winner = 'AWAY_TEAM'
    FROM finished
    UNION ALL
    SELECT competition_code, away_team_id, away_score, home_score,
           winner = 'AWAY_TEAM', winner = 'DRAW', winner = 'HOME_TEAM'
    FROM finished
)
SELECT competition_code, team_id, count(*) AS matches_played, count(*) FILTER (won) AS wins,
       count(*) FILTER (drew) AS draws, count(*) FILTER (lost) AS losses,
       3 * wins + draws AS total_points, coalesce(sum(scored), 0)::BIGINT AS goals_scored,
       coalesce(sum(conceded), 0)::BIGINT AS goals_conceded
FROM sides
GROUP BY competition_code, team_id
