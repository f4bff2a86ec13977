-- uses: winning_documents, flatten_standings
SELECT * FROM raw_standings s
WHERE NOT EXISTS (
    FROM winning_documents w
    WHERE endpoint = 'standings' AND w.competition_code = s.competition_code
      AND w.season_id IS NOT DISTINCT FROM s.season_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM raw_standings)
           + row_number() OVER (ORDER BY fetched_at, snapshot_id, group_index, item_index),
       s.* EXCLUDE (snapshot_id, group_index, item_index), fetched_at
FROM flatten_standings s JOIN winning_documents USING (snapshot_id)
