SELECT time_bucket(INTERVAL 15 MINUTES, extracted_at) AS window_start,
       window_start + INTERVAL 15 MINUTES AS window_end, endpoint, count(*) AS loads,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'error') AS errors,
       coalesce(sum(records_loaded) FILTER (status = 'success'), 0)::BIGINT AS records
FROM extraction_log
WHERE extracted_at IS NOT NULL
GROUP BY window_start, endpoint
