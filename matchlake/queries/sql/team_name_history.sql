WITH names AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY fetched_at NULLS FIRST, feed_id) AS n
    FROM (
        SELECT team_id, name, fetched_at, feed_id FROM team_feed
        UNION
        SELECT id, name, NULL, NULL FROM raw_teams
    )
),
starts AS (
    FROM names
    QUALIFY n = 1 OR name IS DISTINCT FROM lag(name) OVER (PARTITION BY team_id ORDER BY n)
)
SELECT team_id, (row_number() OVER versions)::INT AS version_no, name AS team_name,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY team_id ORDER BY n)
