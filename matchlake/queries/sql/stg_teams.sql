SELECT * EXCLUDE (address, website, raw_payload) RENAME (id AS team_id, name AS team_name)
FROM raw_teams
