-- uses: match_payloads
WITH cells AS (
    SELECT id AS match_id, competition_code, unnest([
        {column_name: 'utc_date', stored_value: strftime(utc_date, '%Y-%m-%dT%H:%M:%SZ'),
         column_type: 'timestamp', value: doc -> 'utcDate'},
        ('season_id', season_id::VARCHAR, 'bigint', doc -> '$.season.id'),
        ('matchday', matchday::VARCHAR, 'int', doc -> 'matchday'),
        ('stage', stage, 'string', doc -> 'stage'),
        ('group_name', group_name, 'string', doc -> 'group'),
        ('home_team_id', home_team_id::VARCHAR, 'bigint', doc -> '$.homeTeam.id'),
        ('home_team_name', home_team_name, 'string', doc -> '$.homeTeam.name'),
        ('away_team_id', away_team_id::VARCHAR, 'bigint', doc -> '$.awayTeam.id'),
        ('away_team_name', away_team_name, 'string', doc -> '$.awayTeam.name')
    ], recursive := true)
    FROM match_payloads
    WHERE doc IS NOT NULL
),
texts AS (SELECT *, value ->> '$' AS text FROM cells)
SELECT match_id, column_name, competition_code, stored_value,
       CASE WHEN json_type(value) IN ('OBJECT', 'ARRAY') THEN NULL
            WHEN column_type = 'string' THEN text
            WHEN column_type = 'int' THEN try_cast(regexp_extract(text, '^-?\d+$') AS INT)::VARCHAR
            WHEN column_type = 'bigint'
            THEN try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT)::VARCHAR
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             AND try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN text
       END AS payload_value
FROM texts
WHERE stored_value IS DISTINCT FROM payload_value
