-- uses: match_payloads
SELECT id AS match_id,
       try_cast(regexp_extract(doc ->> '$.score.halfTime.home', '^-?\d+$') AS INT)
           AS half_time_home,
       try_cast(regexp_extract(doc ->> '$.score.halfTime.away', '^-?\d+$') AS INT)
           AS half_time_away,
       CASE WHEN json_type(doc, '$.score.duration') = 'VARCHAR'
            THEN doc ->> '$.score.duration' END AS duration,
       try_cast(regexp_extract(doc ->> 'attendance', '^-?\d+$') AS INT) AS attendance,
       CASE WHEN json_type(doc, '$.referees') = 'ARRAY'
            THEN json_array_length(doc, '$.referees')::INT END AS referee_count,
       try_cast(regexp_extract(doc ->> '$.referees[0].id', '^-?\d+$') AS BIGINT)
           AS first_referee_id,
       CASE WHEN json_type(doc, '$.referees[0].name') = 'VARCHAR'
            THEN doc ->> '$.referees[0].name' END AS first_referee_name
FROM match_payloads
