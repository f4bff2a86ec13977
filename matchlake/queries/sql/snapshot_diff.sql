-- uses: valid_documents, flatten_matches
WITH pairs AS (
    SELECT snapshot_id, competition_code, lag(snapshot_id) OVER (
        PARTITION BY competition_code, season_id ORDER BY fetched_at, snapshot_id
    ) AS previous_snapshot_id
    FROM valid_documents
    WHERE endpoint = 'matches' AND has_list
    QUALIFY previous_snapshot_id IS NOT NULL
),
listed AS (
    SELECT snapshot_id AS listed_in, id AS match_id, status,
           (utc_date, status, home_team_id, away_team_id, home_score, away_score, winner) AS state
    FROM flatten_matches
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY item_index DESC) = 1
),
older AS (SELECT * FROM pairs JOIN listed ON listed_in = previous_snapshot_id),
newer AS (SELECT * FROM pairs JOIN listed ON listed_in = snapshot_id)
SELECT snapshot_id, match_id, previous_snapshot_id, competition_code,
       CASE WHEN older.listed_in IS NULL THEN 'added' WHEN newer.listed_in IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       older.status AS old_status, newer.status AS new_status
FROM older FULL JOIN newer USING (snapshot_id, match_id, previous_snapshot_id, competition_code)
WHERE older.state IS DISTINCT FROM newer.state
