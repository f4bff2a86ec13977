-- The raw layer after loading the files of all days, and after loading only those of the last.
-- uses: stored_rows, landed_files, documents, valid_documents, entries
WITH files AS (
    SELECT *, 'all' AS days FROM landed_files SEMI JOIN documents USING (snapshot_id)
    UNION ALL
    SELECT *, 'last' FROM landed_files SEMI JOIN documents USING (snapshot_id)
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM landed_files)
),
stored AS (SELECT *, unnest(['all', 'last']) AS days, false AS is_written FROM stored_rows),
loaded AS (
    SELECT v.*, days, snapshot_date, 'raw_' || v.endpoint AS table_name,
           v.fetched_at AS extracted_at, true AS is_written
    FROM files JOIN valid_documents v USING (snapshot_id)
    WHERE has_list
),
keyed AS (
    FROM stored
    UNION ALL BY NAME
    SELECT *, try_cast(entry ->> 'id' AS BIGINT) AS key
    FROM loaded JOIN entries USING (snapshot_id, endpoint)
),
winners AS (
    FROM loaded
    WHERE endpoint IN ('standings', 'scorers')
    QUALIFY snapshot_date = max(snapshot_date) OVER (
        PARTITION BY days, endpoint, competition_code, season_id)
)
SELECT days, table_name,
       first(competition_code ORDER BY is_written, snapshot_date, competition_code)
           AS competition_code,
       last(extracted_at ORDER BY is_written, snapshot_date, competition_code) AS extracted_at,
       bool_or(is_written) AS is_written
FROM keyed
WHERE table_name IN ('raw_matches', 'raw_teams')
GROUP BY days, table_name, key
UNION ALL
SELECT days, table_name, competition_code, extracted_at, false
FROM stored s
WHERE table_name NOT IN ('raw_matches', 'raw_teams') AND NOT EXISTS (
    FROM winners w
    WHERE w.days = s.days AND w.table_name = s.table_name
      AND w.competition_code = s.competition_code AND w.season_id IS NOT DISTINCT FROM s.key)
UNION ALL
SELECT days, table_name, competition_code, extracted_at, true
FROM winners JOIN entries USING (snapshot_id)
UNION ALL
SELECT days, 'extraction_log', competition_code, fetched_at, true FROM files
