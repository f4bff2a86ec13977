-- uses: landed_files, documents
SELECT d.competition_code, snapshot_date, d.endpoint,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(doc, '$.competition.code') = 'VARCHAR'
            THEN doc ->> '$.competition.code' END AS body_code,
       CASE WHEN json_type(list) = 'ARRAY' THEN json_array_length(list)::INT END AS list_length
FROM landed_files JOIN documents d USING (snapshot_id)
