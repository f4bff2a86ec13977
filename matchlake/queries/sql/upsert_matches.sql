WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST, feed_id) AS n
    FROM (
        SELECT * EXCLUDE (raw_payload) FROM raw_matches
        UNION ALL BY NAME
        SELECT * RENAME (match_id AS id), fetched_at AS extracted_at FROM match_feed
    )
),
newest AS (FROM versions QUALIFY n = max(n) OVER (PARTITION BY id))
SELECT oldest.* EXCLUDE (n, feed_id, fetched_at) REPLACE (
    newest.status AS status, newest.home_score AS home_score, newest.away_score AS away_score,
    newest.winner AS winner, newest.extracted_at AS extracted_at)
FROM versions oldest JOIN newest ON oldest.id = newest.id AND oldest.n = 1
