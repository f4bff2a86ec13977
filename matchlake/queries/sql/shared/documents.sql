-- Responses of the four known endpoints, parsed. doc is null for a malformed body.
SELECT *, doc -> endpoint AS list
FROM (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM api_snapshots
    WHERE endpoint IN ('matches', 'teams', 'standings', 'scorers')
)
