-- uses: rows_after_loads
SELECT table_name, competition_code, count(*) AS row_count, max(extracted_at) AS last_extracted_at
FROM rows_after_loads
WHERE days = 'all'
GROUP BY ALL
