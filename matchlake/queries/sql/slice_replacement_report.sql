-- uses: winning_documents
WITH stored AS (
    SELECT 'standings' AS endpoint, competition_code, season_id, count(*) AS n
    FROM raw_standings GROUP BY ALL
    UNION ALL
    SELECT 'scorers', competition_code, season_id, count(*) FROM raw_scorers GROUP BY ALL
)
SELECT coalesce(s.endpoint, w.endpoint) AS endpoint,
       coalesce(s.competition_code, w.competition_code) AS competition_code,
       coalesce(s.season_id, w.season_id) AS season_id, snapshot_id,
       coalesce(n, 0) AS rows_before, coalesce(entry_count, n) AS rows_after,
       CASE WHEN snapshot_id IS NULL THEN 'kept' WHEN entry_count = 0 THEN 'emptied'
            WHEN n IS NULL THEN 'created' ELSE 'replaced' END AS outcome
FROM stored s FULL JOIN winning_documents w
    ON s.endpoint = w.endpoint AND s.competition_code = w.competition_code
   AND s.season_id IS NOT DISTINCT FROM w.season_id
