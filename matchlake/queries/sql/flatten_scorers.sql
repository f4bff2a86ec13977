-- uses: valid_documents, entry_payloads
SELECT snapshot_id, item_index, competition_code, season_id,
       (entry ->> '$.player.id')::BIGINT AS player_id, entry ->> '$.player.name' AS player_name,
       entry ->> '$.player.nationality' AS player_nationality,
       (entry ->> '$.team.id')::BIGINT AS team_id, entry ->> '$.team.name' AS team_name,
       coalesce((entry ->> 'goals')::INT, 0) AS goals,
       coalesce((entry ->> 'assists')::INT, 0) AS assists,
       coalesce((entry ->> 'penalties')::INT, 0) AS penalties, raw_payload
FROM valid_documents JOIN entry_payloads USING (snapshot_id, endpoint)
WHERE endpoint = 'scorers'
