-- uses: load_matches
SELECT * EXCLUDE (raw_payload) FROM load_matches
