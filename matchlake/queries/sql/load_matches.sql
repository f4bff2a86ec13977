-- uses: flatten_matches
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at NULLS FIRST, snapshot_id, item_index) AS n
    FROM (
        FROM raw_matches
        UNION ALL BY NAME
        SELECT m.*, fetched_at, fetched_at AS extracted_at
        FROM flatten_matches m JOIN api_snapshots USING (snapshot_id)
    )
),
newest AS (FROM versions QUALIFY n = max(n) OVER (PARTITION BY id))
SELECT oldest.* EXCLUDE (n, snapshot_id, item_index, fetched_at) REPLACE (
    newest.status AS status, newest.home_score AS home_score, newest.away_score AS away_score,
    newest.winner AS winner, newest.raw_payload AS raw_payload, newest.extracted_at AS extracted_at)
FROM versions oldest JOIN newest ON oldest.id = newest.id AND oldest.n = 1
