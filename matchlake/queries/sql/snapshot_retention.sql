-- uses: landed_files, valid_documents, flatten_matches, flatten_teams
WITH files AS (FROM landed_files WHERE endpoint IN ('matches', 'teams', 'standings', 'scorers')),
listed AS (
    SELECT snapshot_id, id FROM flatten_matches UNION SELECT snapshot_id, id FROM flatten_teams
),
needs AS (
    SELECT snapshot_id
    FROM listed JOIN files USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY snapshot_date, competition_code)
            IN (1, count(*) OVER (PARTITION BY endpoint, id))
    UNION ALL
    SELECT arg_max(snapshot_id, snapshot_date)
    FROM valid_documents JOIN files USING (snapshot_id, competition_code, endpoint)
    WHERE has_list AND endpoint IN ('standings', 'scorers')
    GROUP BY endpoint, competition_code, season_id
)
SELECT competition_code, snapshot_date, endpoint, strlen(body) AS size_bytes,
       (SELECT count(*) FROM needs WHERE needs.snapshot_id = files.snapshot_id) AS needed_for,
       CASE WHEN snapshot_id NOT IN (SELECT snapshot_id FROM valid_documents) THEN 'invalid'
            WHEN snapshot_id IN (FROM needs) THEN 'needed'
            WHEN snapshot_date = max(snapshot_date) OVER () THEN 'recent'
            ELSE 'expired' END AS decision
FROM files
