WITH loads AS (
    SELECT competition_code, endpoint, status, extracted_at::DATE AS day,
           max(extracted_at::DATE) OVER () AS last_day
    FROM extraction_log
    WHERE competition_code IS NOT NULL AND extracted_at IS NOT NULL
),
due AS (
    SELECT *, unnest(['matches', 'teams', 'standings', 'scorers']) AS endpoint
    FROM (
        SELECT competition_code, last_day,
               unnest(generate_series(min(day), last_day, INTERVAL 1 DAY))::DATE AS day
        FROM loads
        GROUP BY competition_code, last_day
    )
),
uncovered AS (
    SELECT competition_code, endpoint, day, last_day, count(*) FILTER (status = 'error') AS errors,
           day - (row_number() OVER (PARTITION BY competition_code, endpoint ORDER BY day))::INT
               AS gap
    FROM due LEFT JOIN loads USING (competition_code, endpoint, day, last_day)
    GROUP BY competition_code, endpoint, day, last_day
    HAVING count(*) FILTER (status = 'success') = 0
)
SELECT competition_code, endpoint, min(day) AS gap_start, max(day) AS gap_end,
       count(*)::INT AS gap_days, sum(errors)::BIGINT AS errors, bool_or(day = last_day) AS is_open
FROM uncovered
GROUP BY competition_code, endpoint, gap
