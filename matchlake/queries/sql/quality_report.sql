-- uses: declared_checks, quality_failures
SELECT model, column_name, rule,
       CASE rule WHEN 'not_null' THEN count(f.model) ELSE count(DISTINCT bad_value) END AS failures,
       failures = 0 AS passed
FROM declared_checks LEFT JOIN quality_failures f USING (model, column_name, rule)
GROUP BY model, column_name, rule
