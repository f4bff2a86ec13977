-- uses: landed_files, flatten_matches, flatten_teams
WITH files AS (SELECT snapshot_id, snapshot_date, fetched_at FROM landed_files),
matches AS (
    SELECT first(m ORDER BY snapshot_date, competition_code, item_index) AS oldest,
           last(m ORDER BY snapshot_date, competition_code, item_index) AS newest
    FROM (FROM flatten_matches JOIN files USING (snapshot_id)) m
    GROUP BY id
),
teams AS (
    FROM flatten_teams JOIN files USING (snapshot_id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY snapshot_date, competition_code, item_index) = 1
)
SELECT oldest.id AS match_id, oldest.competition_code, oldest.competition_name, oldest.season_id,
       oldest.utc_date AS match_date, oldest.stage, oldest.group_name, oldest.matchday,
       newest.status, oldest.home_team_id, oldest.home_team_name, home.tla AS home_team_tla,
       home.crest_url AS home_team_crest, oldest.away_team_id, oldest.away_team_name,
       away.tla AS away_team_tla, away.crest_url AS away_team_crest,
       coalesce(newest.home_score, 0) AS home_score, coalesce(newest.away_score, 0) AS away_score,
       try(home_score + away_score) AS total_goals, newest.winner,
       CASE newest.winner WHEN 'HOME_TEAM' THEN oldest.home_team_name
                          WHEN 'AWAY_TEAM' THEN oldest.away_team_name
                          WHEN 'DRAW' THEN 'DRAW' END AS winner_name,
       newest.status IS NOT DISTINCT FROM 'FINISHED' AS is_finished,
       newest.fetched_at AS extracted_at
FROM matches
LEFT JOIN teams home ON home.id = oldest.home_team_id
LEFT JOIN teams away ON away.id = oldest.away_team_id
