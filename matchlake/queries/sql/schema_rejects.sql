-- uses: documents, list_elements, entries, taken_values
WITH bad_shape AS (
    SELECT snapshot_id FROM documents
    WHERE json_type(doc) <> 'OBJECT' OR json_type(list) NOT IN ('ARRAY', 'NULL')
    UNION
    SELECT snapshot_id FROM list_elements
    WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
       OR endpoint = 'standings' AND json_type(element, '$.table') NOT IN ('ARRAY', 'NULL')
    UNION
    SELECT snapshot_id FROM entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
),
missing_id AS (
    SELECT snapshot_id FROM entries
    WHERE endpoint IN ('matches', 'teams') AND (entry ->> 'id') IS NULL
),
bad_value AS (
    SELECT snapshot_id FROM taken_values
    WHERE NOT CASE column_type
        WHEN 'string' THEN kind NOT IN ('OBJECT', 'ARRAY')
        WHEN 'int' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
            AND try_strptime(text, '%Y-%m-%d') IS NOT NULL
        WHEN 'timestamp' THEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            AND try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    END
),
too_long AS (
    SELECT snapshot_id FROM taken_values WHERE length(text) > max_length
    UNION
    SELECT snapshot_id FROM documents WHERE length(competition_code) > 10
)
SELECT * FROM (
    SELECT snapshot_id, competition_code, endpoint, fetched_at,
           CASE WHEN doc IS NULL THEN 'malformed_json'
                WHEN snapshot_id IN (FROM bad_shape) THEN 'bad_shape'
                WHEN snapshot_id IN (FROM missing_id) THEN 'missing_id'
                WHEN snapshot_id IN (FROM bad_value) THEN 'bad_value'
                WHEN snapshot_id IN (FROM too_long) THEN 'too_long' END AS reason
    FROM documents
)
WHERE reason IS NOT NULL
