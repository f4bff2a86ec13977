WITH flagged AS (
    SELECT *, status IS NOT DISTINCT FROM 'FINISHED' AS finished,
           coalesce(winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW'), false) AS known
    FROM raw_matches
),
problems (match_id, problem) AS (
    SELECT id, 'no_winner' FROM flagged WHERE finished AND NOT known
    UNION ALL
    SELECT id, 'no_score' FROM flagged WHERE finished AND (home_score IS NULL OR away_score IS NULL)
    UNION ALL
    SELECT id, 'no_team' FROM flagged WHERE finished AND (home_team_id = away_team_id) IS NULL
    UNION ALL
    SELECT id, 'winner_against_score' FROM flagged
    WHERE finished AND known AND (home_score > away_score AND winner <> 'HOME_TEAM'
                               OR home_score < away_score AND winner <> 'AWAY_TEAM')
    UNION ALL
    SELECT id, 'early_winner' FROM flagged WHERE known AND NOT finished
    UNION ALL
    SELECT id, 'same_team' FROM flagged WHERE home_team_id = away_team_id
)
SELECT match_id, problem, competition_code FROM problems JOIN raw_matches ON id = match_id
