WITH marked AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER series AS starts_run
    FROM api_snapshots
    WINDOW series AS (PARTITION BY competition_code, endpoint ORDER BY fetched_at, snapshot_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER series AS run
    FROM marked
    WINDOW series AS (PARTITION BY competition_code, endpoint ORDER BY fetched_at, snapshot_id)
)
SELECT first(snapshot_id ORDER BY fetched_at, snapshot_id) AS snapshot_id,
       competition_code, endpoint, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, count(*) AS copies,
       strlen(body) AS size_bytes, sha256(body) AS sha256
FROM numbered
GROUP BY competition_code, endpoint, run, body
