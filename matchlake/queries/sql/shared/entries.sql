-- What becomes a row: a list element or, for standings, an entry of a group's table.
-- uses: list_elements
SELECT snapshot_id, endpoint, NULL::INT AS group_index, list_index AS item_index,
       NULL::JSON AS table_group, element AS entry
FROM list_elements
WHERE endpoint <> 'standings'
UNION ALL
SELECT snapshot_id, endpoint, list_index,
       (generate_subscripts((element -> 'table')::JSON[], 1) - 1)::INT,
       element, unnest((element -> 'table')::JSON[])
FROM list_elements
WHERE endpoint = 'standings' AND json_type(element, '$.table') = 'ARRAY'
