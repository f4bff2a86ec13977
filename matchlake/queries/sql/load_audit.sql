-- A new error_message is given only up to its colon; the detail after it is free text.
-- uses: documents, valid_documents, schema_rejects
SELECT * FROM extraction_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM extraction_log)
           + row_number() OVER (ORDER BY d.fetched_at, snapshot_id),
       d.competition_code, d.endpoint, coalesce(entry_count, 0)::INT,
       CASE WHEN reason IS NULL THEN 'success' ELSE 'error' END, reason, d.fetched_at
FROM documents d
LEFT JOIN valid_documents USING (snapshot_id)
LEFT JOIN schema_rejects USING (snapshot_id)
