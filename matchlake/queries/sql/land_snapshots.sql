-- uses: archive_snapshots
SELECT * EXCLUDE (snapshot_id) FROM archive_snapshots
