-- Every non-null JSON value that a column takes, with that column's type and length limit.
-- uses: documents, entries
WITH rules (endpoint, column_type, max_length, paths) AS (VALUES
    ('matches', 'bigint', NULL, ['id', 'season.id', 'homeTeam.id', 'awayTeam.id']),
    ('matches', 'int', NULL, ['matchday', 'score.fullTime.home', 'score.fullTime.away']),
    ('matches', 'date', NULL, ['season.startDate', 'season.endDate']),
    ('matches', 'timestamp', NULL, ['utcDate']),
    ('matches', 'string', 100, ['competition.name', 'homeTeam.name', 'awayTeam.name']),
    ('matches', 'string', 50, ['stage', 'group']),
    ('matches', 'string', 30, ['status']),
    ('matches', 'string', 20, ['score.winner']),
    ('teams', 'bigint', NULL, ['id']),
    ('teams', 'int', NULL, ['founded']),
    ('teams', 'string', NULL, ['crest', 'address', 'website']),
    ('teams', 'string', 100, ['name', 'clubColors', 'venue']),
    ('teams', 'string', 50, ['shortName']),
    ('teams', 'string', 10, ['tla']),
    ('standings', 'bigint', NULL, ['team.id']),
    ('standings', 'int', NULL, ['position', 'playedGames', 'won', 'draw', 'lost', 'points',
                                'goalsFor', 'goalsAgainst', 'goalDifference']),
    ('standings', 'string', 100, ['team.name']),
    ('scorers', 'bigint', NULL, ['player.id', 'team.id']),
    ('scorers', 'int', NULL, ['goals', 'assists', 'penalties']),
    ('scorers', 'string', 100, ['player.name', 'player.nationality', 'team.name'])
),
taken AS (
    SELECT snapshot_id, column_type, max_length, json_extract(entry, '$.' || path) AS value
    FROM entries JOIN (SELECT *, unnest(paths) AS path FROM rules) USING (endpoint)
    UNION ALL
    SELECT snapshot_id, 'string', 50, unnest([table_group -> 'stage', table_group -> 'group'])
    FROM entries
    UNION ALL
    SELECT snapshot_id, 'bigint', NULL, doc -> '$.season.id'
    FROM documents
    WHERE endpoint IN ('standings', 'scorers') AND json_array_length(list) > 0
)
SELECT snapshot_id, column_type, max_length, json_type(value) AS kind, value ->> '$' AS text
FROM taken
WHERE json_type(value) <> 'NULL'
