WITH marked AS (
    SELECT *, extracted_at > lag(extracted_at) OVER loads + INTERVAL 10 MINUTES AS starts_run
    FROM extraction_log
    WHERE competition_code IS NOT NULL AND extracted_at IS NOT NULL
    WINDOW loads AS (PARTITION BY competition_code ORDER BY extracted_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER loads AS run
    FROM marked
    WINDOW loads AS (PARTITION BY competition_code ORDER BY extracted_at, id)
)
SELECT competition_code, min(extracted_at) AS run_start, max(extracted_at) AS run_end,
       count(*) AS loads, count(*) FILTER (status = 'error') AS errors,
       CASE WHEN errors = 0 THEN 'clean'
            WHEN last(status ORDER BY extracted_at, id) = 'error' THEN 'failed'
            ELSE 'recovered' END AS outcome
FROM numbered
GROUP BY competition_code, run
