-- uses: valid_documents, entry_payloads
SELECT snapshot_id, item_index, (entry ->> 'id')::BIGINT AS id, competition_code,
       entry ->> '$.competition.name' AS competition_name,
       (entry ->> '$.season.id')::BIGINT AS season_id,
       (entry ->> '$.season.startDate')::DATE AS season_start_date,
       (entry ->> '$.season.endDate')::DATE AS season_end_date,
       (entry ->> 'utcDate')::TIMESTAMP AS utc_date,
       entry ->> 'status' AS status, (entry ->> 'matchday')::INT AS matchday,
       entry ->> 'stage' AS stage, entry ->> 'group' AS group_name,
       (entry ->> '$.homeTeam.id')::BIGINT AS home_team_id,
       entry ->> '$.homeTeam.name' AS home_team_name,
       (entry ->> '$.awayTeam.id')::BIGINT AS away_team_id,
       entry ->> '$.awayTeam.name' AS away_team_name,
       (entry ->> '$.score.fullTime.home')::INT AS home_score,
       (entry ->> '$.score.fullTime.away')::INT AS away_score,
       entry ->> '$.score.winner' AS winner, raw_payload
FROM valid_documents JOIN entry_payloads USING (snapshot_id, endpoint)
WHERE endpoint = 'matches'
