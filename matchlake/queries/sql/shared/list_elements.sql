-- The top-level elements of every document's list.
-- uses: documents
SELECT snapshot_id, endpoint, unnest(list::JSON[]) AS element,
       (generate_subscripts(list::JSON[], 1) - 1)::INT AS list_index
FROM documents
WHERE json_type(list) = 'ARRAY'
