-- uses: documents, entries, schema_rejects
SELECT snapshot_id, competition_code, endpoint, fetched_at,
       CASE WHEN regexp_full_match(doc ->> '$.season.id', '-?\d+')
            THEN try_cast(doc ->> '$.season.id' AS BIGINT) END AS season_id,
       coalesce(json_array_length(list), 0) > 0 AS has_list,
       (SELECT count(*) FROM entries e WHERE e.snapshot_id = d.snapshot_id) AS entry_count
FROM documents d
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM schema_rejects)
