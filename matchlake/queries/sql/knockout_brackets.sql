WITH RECURSIVE knockouts AS (
    SELECT *, CASE WHEN status = 'FINISHED' AND winner = 'HOME_TEAM' THEN home_team_id
                   WHEN status = 'FINISHED' AND winner = 'AWAY_TEAM' THEN away_team_id
              END AS winner_team_id
    FROM raw_matches
    WHERE stage NOT IN ('REGULAR_SEASON', 'GROUP_STAGE')
      AND COLUMNS(['competition_code', 'season_id', 'utc_date']) IS NOT NULL
),
linked AS (
    SELECT id AS match_id, competition_code, season_id, stage, winner_team_id, (
        SELECT first(later.id ORDER BY later.utc_date, later.id)
        FROM knockouts later
        WHERE later.competition_code = k.competition_code AND later.season_id = k.season_id
          AND later.utc_date > k.utc_date
          AND k.winner_team_id IN (later.home_team_id, later.away_team_id)
    ) AS next_match_id
    FROM knockouts k
),
walk (start, reached, steps) AS (
    SELECT match_id, match_id, 0 FROM linked
    UNION ALL
    SELECT start, next_match_id, steps + 1
    FROM walk JOIN linked ON match_id = reached
    WHERE next_match_id IS NOT NULL
)
SELECT origin.*, reached AS last_match_id, steps AS steps_to_last,
       target.winner_team_id AS last_winner_team_id
FROM walk
JOIN linked origin ON origin.match_id = start
JOIN linked target ON target.match_id = reached AND target.next_match_id IS NULL
