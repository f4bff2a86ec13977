WITH newest AS (
    SELECT * EXCLUDE (feed_id) RENAME (match_id AS id, fetched_at AS extracted_at)
    FROM match_feed
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, feed_id DESC) = 1
),
compared AS (
    SELECT newest.id, raw_matches.id IS NULL AS is_new,
           [name FOR name IN json_keys(to_json(newest))[2:-2]
            IF (to_json(newest) ->> name) IS DISTINCT FROM (to_json(raw_matches) ->> name)] AS names
    FROM newest LEFT JOIN raw_matches USING (id)
)
SELECT id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN NOT is_new THEN array_to_string(names, ',') END AS changed_columns,
       newest.* EXCLUDE (id)
FROM compared JOIN newest USING (id)
WHERE is_new OR len(names) > 0
