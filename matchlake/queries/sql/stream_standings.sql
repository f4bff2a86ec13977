-- uses: winning_documents, flatten_standings
SELECT s.* EXCLUDE (raw_payload), fetched_at
FROM flatten_standings s JOIN winning_documents USING (snapshot_id)
