-- The document that each standings or scorers slice ends up holding.
-- uses: valid_documents
SELECT *
FROM valid_documents
WHERE has_list AND endpoint IN ('standings', 'scorers')
QUALIFY row_number() OVER (
    PARTITION BY endpoint, competition_code, season_id
    ORDER BY fetched_at DESC, snapshot_id DESC) = 1
