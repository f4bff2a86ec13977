WITH RECURSIVE walk AS (
    SELECT snapshot_id, NULL::VARCHAR AS path, body::JSON AS value
    FROM api_snapshots
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    UNION ALL
    SELECT snapshot_id,
           unnest(CASE json_type(value)
               WHEN 'OBJECT' THEN [concat_ws('.', path, key) FOR key IN json_keys(value)]
               ELSE [path || '[]' FOR element IN json_extract(value, '$[*]')] END),
           unnest(CASE json_type(value)
               WHEN 'OBJECT' THEN json_extract(value, '$.*')
               ELSE json_extract(value, '$[*]') END)
    FROM walk
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT endpoint, path,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT snapshot_id) AS documents,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM walk JOIN api_snapshots USING (snapshot_id)
WHERE path IS NOT NULL
GROUP BY ALL
