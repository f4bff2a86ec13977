SELECT id AS log_id, competition_code, endpoint, extracted_at, records_loaded,
       quantile_disc(records_loaded, 0.5) OVER recent AS baseline,
       CASE WHEN records_loaded < baseline / 2 THEN 'low'
            WHEN records_loaded / 2 > baseline THEN 'high' END AS direction
FROM extraction_log
WHERE status = 'success'
  AND COLUMNS(['competition_code', 'endpoint', 'records_loaded', 'extracted_at']) IS NOT NULL
WINDOW recent AS (PARTITION BY competition_code, endpoint ORDER BY extracted_at, id
                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 7 AND direction IS NOT NULL
