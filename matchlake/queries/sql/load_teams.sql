-- uses: flatten_teams
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at NULLS FIRST, snapshot_id, item_index) AS n
    FROM (
        FROM raw_teams
        UNION ALL BY NAME
        SELECT t.*, fetched_at, fetched_at AS extracted_at
        FROM flatten_teams t JOIN api_snapshots USING (snapshot_id)
    )
),
newest AS (FROM versions QUALIFY n = max(n) OVER (PARTITION BY id))
SELECT oldest.* EXCLUDE (n, snapshot_id, item_index, fetched_at) REPLACE (
    newest.name AS name, newest.raw_payload AS raw_payload, newest.extracted_at AS extracted_at)
FROM versions oldest JOIN newest ON oldest.id = newest.id AND oldest.n = 1
