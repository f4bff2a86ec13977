-- uses: valid_documents, entry_payloads
SELECT snapshot_id, group_index, item_index, competition_code, season_id,
       table_group ->> 'stage' AS stage, table_group ->> 'group' AS group_name,
       (entry ->> 'position')::INT AS position, (entry ->> '$.team.id')::BIGINT AS team_id,
       entry ->> '$.team.name' AS team_name, (entry ->> 'playedGames')::INT AS played_games,
       (entry ->> 'won')::INT AS won, (entry ->> 'draw')::INT AS draw,
       (entry ->> 'lost')::INT AS lost, (entry ->> 'points')::INT AS points,
       (entry ->> 'goalsFor')::INT AS goals_for, (entry ->> 'goalsAgainst')::INT AS goals_against,
       (entry ->> 'goalDifference')::INT AS goal_difference, raw_payload
FROM valid_documents JOIN entry_payloads USING (snapshot_id, endpoint)
WHERE endpoint = 'standings'
