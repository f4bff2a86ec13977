WITH loads AS (
    SELECT *, count(*) FILTER (status = 'success') OVER (
        PARTITION BY competition_code, endpoint ORDER BY extracted_at DESC, id DESC
    ) AS successes_from_here
    FROM extraction_log
    WHERE extracted_at IS NOT NULL
)
SELECT competition_code, endpoint, count(*) AS loads, count(*) FILTER (status = 'error') AS errors,
       errors / count(*) AS error_rate,
       count(*) FILTER (status = 'success' AND records_loaded = 0) AS empty_loads,
       last(status ORDER BY extracted_at, id) AS last_status,
       max(extracted_at) FILTER (status = 'success') AS last_success_at,
       last(records_loaded ORDER BY extracted_at, id) FILTER (status = 'success') AS last_records,
       count(*) FILTER (status = 'error' AND successes_from_here = 0) AS errors_since_success,
       last_success_at::DATE IS DISTINCT FROM (SELECT max(extracted_at)::DATE FROM extraction_log)
           AS is_stale
FROM loads
GROUP BY competition_code, endpoint
