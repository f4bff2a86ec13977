-- uses: frozen_column_drift, match_payloads
WITH drift AS (
    SELECT match_id AS id, map(list(column_name), list(if(
               length(payload_value) <= if(column_name IN ('stage', 'group_name'), 50, 100),
               payload_value, NULL))) AS fix
    FROM frozen_column_drift
    GROUP BY match_id
),
latest AS (
    SELECT *,
           if(map_contains(fix, 'season_id'), fix['season_id']::BIGINT, season_id) AS season,
           if(map_contains(fix, 'home_team_id'), fix['home_team_id']::BIGINT, home_team_id) AS home,
           if(map_contains(fix, 'away_team_id'), fix['away_team_id']::BIGINT, away_team_id) AS away,
           if(map_contains(fix, 'home_team_name'), fix['home_team_name'], home_team_name) AS host,
           if(map_contains(fix, 'away_team_name'), fix['away_team_name'], away_team_name) AS guest,
           try(regexp_extract(doc ->> '$.season.startDate', '^\d{4}-\d\d-\d\d$')::DATE) AS opens,
           try(regexp_extract(doc ->> '$.season.endDate', '^\d{4}-\d\d-\d\d$')::DATE) AS closes
    FROM match_payloads LEFT JOIN drift USING (id)
),
repaired AS (
    SELECT id, coalesce(fix['utc_date']::TIMESTAMP, utc_date) AS utc_date,
           coalesce(season, season_id) AS season_id,
           coalesce(fix['matchday']::INT, matchday) AS matchday,
           coalesce(fix['stage'], stage) AS stage,
           coalesce(fix['group_name'], group_name) AS group_name,
           coalesce(home, home_team_id) AS home_team_id,
           if(home IS NULL OR home = home_team_id AND host IS NULL, home_team_name, host)
               AS home_team_name,
           coalesce(away, away_team_id) AS away_team_id,
           if(away IS NULL OR away = away_team_id AND guest IS NULL, away_team_name, guest)
               AS away_team_name,
           if(season IS NULL OR season = season_id AND opens IS NULL, season_start_date, opens)
               AS season_start_date,
           if(season IS NULL OR season = season_id AND closes IS NULL, season_end_date, closes)
               AS season_end_date
    FROM latest
)
SELECT id, concat_ws(',',
           if(r.utc_date IS DISTINCT FROM m.utc_date, 'utc_date', NULL),
           if(r.season_id IS DISTINCT FROM m.season_id, 'season_id', NULL),
           if(r.matchday IS DISTINCT FROM m.matchday, 'matchday', NULL),
           if(r.stage IS DISTINCT FROM m.stage, 'stage', NULL),
           if(r.group_name IS DISTINCT FROM m.group_name, 'group_name', NULL),
           if(r.home_team_id IS DISTINCT FROM m.home_team_id, 'home_team_id', NULL),
           if(r.home_team_name IS DISTINCT FROM m.home_team_name, 'home_team_name', NULL),
           if(r.away_team_id IS DISTINCT FROM m.away_team_id, 'away_team_id', NULL),
           if(r.away_team_name IS DISTINCT FROM m.away_team_name, 'away_team_name', NULL),
           if(r.season_start_date IS DISTINCT FROM m.season_start_date, 'season_start_date', NULL),
           if(r.season_end_date IS DISTINCT FROM m.season_end_date, 'season_end_date', NULL)
       ) AS repaired_columns, r.* EXCLUDE (id)
FROM repaired r JOIN raw_matches m USING (id)
WHERE repaired_columns != ''
