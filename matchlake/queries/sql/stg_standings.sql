SELECT * EXCLUDE (raw_payload) RENAME (id AS standing_id) FROM raw_standings
