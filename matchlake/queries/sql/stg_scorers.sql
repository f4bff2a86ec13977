SELECT * EXCLUDE (raw_payload, goals, assists, penalties, extracted_at) RENAME (id AS scorer_id),
       coalesce(COLUMNS(['goals', 'assists', 'penalties']), 0), extracted_at
FROM raw_scorers
