-- uses: landed_files
SELECT competition_code, snapshot_date, endpoint, snapshot_id,
       strlen(body) AS size_bytes, sha256(body) AS sha256
FROM landed_files
