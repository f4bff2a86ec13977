-- uses: valid_documents, entry_payloads
SELECT snapshot_id, item_index, (entry ->> 'id')::BIGINT AS id, competition_code,
       entry ->> 'name' AS name, entry ->> 'shortName' AS short_name, entry ->> 'tla' AS tla,
       entry ->> 'crest' AS crest_url, entry ->> 'address' AS address,
       entry ->> 'website' AS website, (entry ->> 'founded')::INT AS founded,
       entry ->> 'clubColors' AS club_colors, entry ->> 'venue' AS venue,
       raw_payload
FROM valid_documents JOIN entry_payloads USING (snapshot_id, endpoint)
WHERE endpoint = 'teams'
