-- uses: winning_documents, flatten_scorers
SELECT * FROM raw_scorers s
WHERE NOT EXISTS (
    FROM winning_documents w
    WHERE endpoint = 'scorers' AND w.competition_code = s.competition_code
      AND w.season_id IS NOT DISTINCT FROM s.season_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM raw_scorers)
           + row_number() OVER (ORDER BY fetched_at, snapshot_id, item_index),
       s.* EXCLUDE (snapshot_id, item_index), fetched_at
FROM flatten_scorers s JOIN winning_documents USING (snapshot_id)
