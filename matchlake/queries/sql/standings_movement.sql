-- uses: valid_documents, flatten_standings
WITH daily AS (
    SELECT snapshot_id, fetched_at::DATE AS snapshot_date
    FROM valid_documents
    WHERE endpoint = 'standings' AND season_id IS NOT NULL AND entry_count > 0
    QUALIFY row_number() OVER (
        PARTITION BY competition_code, season_id, fetched_at::DATE
        ORDER BY fetched_at DESC, snapshot_id DESC) = 1
),
places AS (
    SELECT competition_code, season_id, team_id, snapshot_date, position, points
    FROM daily JOIN flatten_standings USING (snapshot_id)
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, team_id ORDER BY group_index, item_index) = 1
)
SELECT *, lag(snapshot_date) OVER days AS previous_date,
       lag(position) OVER days - position AS places_gained,
       points - lag(points) OVER days AS points_gained
FROM places
WINDOW days AS (PARTITION BY competition_code, season_id, team_id ORDER BY snapshot_date)
