-- uses: landed_files, flatten_matches, flatten_teams
WITH files AS (
    SELECT snapshot_id, list_position(['WC', 'BSA'], competition_code) AS turn
    FROM landed_files
    WHERE competition_code IN ('WC', 'BSA')
      AND snapshot_date = (SELECT max(snapshot_date) FROM landed_files)
),
matches AS (
    SELECT first(m ORDER BY turn NULLS FIRST, item_index) AS oldest,
           last(m ORDER BY turn NULLS FIRST, item_index) AS newest
    FROM (FROM raw_matches UNION ALL BY NAME FROM flatten_matches JOIN files USING (snapshot_id)) m
    GROUP BY id
),
teams AS (
    FROM (FROM raw_teams UNION ALL BY NAME FROM flatten_teams JOIN files USING (snapshot_id))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn NULLS FIRST, item_index) = 1
),
played AS (FROM matches WHERE oldest.competition_code = 'WC' AND newest.status = 'FINISHED'),
sides (team_id, team_name, match_date, scored, conceded, won, drew, lost) AS (
    SELECT oldest.home_team_id, oldest.home_team_name, oldest.utc_date,
           coalesce(newest.home_score, 0), coalesce(newest.away_score, 0),
           newest.winner = 'HOME_TEAM', newest.winner = 'DRAW', newest.winner = 'AWAY_TEAM'
    FROM played
    UNION ALL
    SELECT oldest.away_team_id, oldest.away_team_name, oldest.utc_date,
           coalesce(newest.away_score, 0), coalesce(newest.home_score, 0),
           newest.winner = 'AWAY_TEAM', newest.winner = 'DRAW', newest.winner = 'HOME_TEAM'
    FROM played
)
SELECT team_id, team_name, count(*) AS matches_played, count(*) FILTER (won) AS wins,
       count(*) FILTER (drew) AS draws, count(*) FILTER (lost) AS losses,
       3 * wins + draws AS total_points, sum(scored)::BIGINT AS goals_scored,
       sum(conceded)::BIGINT AS goals_conceded, goals_scored - goals_conceded AS goal_difference,
       round(100 * goals_scored / matches_played) / 100 AS avg_goals_scored,
       round(100 * goals_conceded / matches_played) / 100 AS avg_goals_conceded,
       max(match_date) AS last_match_date, tla, crest_url
FROM sides LEFT JOIN teams ON teams.id = team_id
GROUP BY team_id, team_name, tla, crest_url
