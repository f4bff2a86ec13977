-- uses: rows_after_loads
SELECT table_name, competition_code, count(*) AS row_count,
       count(*) FILTER (is_written) AS rows_written
FROM rows_after_loads
WHERE days = 'last'
GROUP BY ALL
