-- The response that each file holds once all reruns have overwritten it.
SELECT *, fetched_at::DATE AS snapshot_date
FROM api_snapshots
QUALIFY row_number() OVER (
    PARTITION BY competition_code, fetched_at::DATE, endpoint
    ORDER BY fetched_at DESC, snapshot_id DESC) = 1
