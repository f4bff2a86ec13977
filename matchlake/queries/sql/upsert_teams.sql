WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST, feed_id) AS n
    FROM (
        SELECT * EXCLUDE (raw_payload) FROM raw_teams
        UNION ALL BY NAME
        SELECT * RENAME (team_id AS id), fetched_at AS extracted_at FROM team_feed
    )
),
newest AS (FROM versions QUALIFY n = max(n) OVER (PARTITION BY id))
SELECT oldest.* EXCLUDE (n, feed_id, fetched_at)
           REPLACE (newest.name AS name, newest.extracted_at AS extracted_at),
       CASE WHEN oldest.feed_id IS NOT NULL THEN 'inserted'
            WHEN newest.feed_id IS NULL THEN 'untouched'
            WHEN newest.name IS DISTINCT FROM oldest.name THEN 'renamed'
            ELSE 'confirmed' END AS outcome
FROM versions oldest JOIN newest ON oldest.id = newest.id AND oldest.n = 1
