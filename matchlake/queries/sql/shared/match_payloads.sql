-- Stored matches with their payload parsed; doc is null unless it is a JSON object.
SELECT *, CASE WHEN NOT json_valid(raw_payload) THEN NULL
               WHEN json_type(raw_payload) = 'OBJECT' THEN raw_payload::JSON END AS doc
FROM raw_matches
