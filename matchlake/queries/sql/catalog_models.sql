-- uses: upsert_matches, upsert_teams
WITH matches AS (
    SELECT 'before' AS phase, * FROM raw_matches
    UNION ALL BY NAME
    SELECT 'after' AS phase, * FROM upsert_matches
),
results AS (
    SELECT phase, competition_code, unnest([home_team_id, away_team_id]) AS team_id,
           unnest([home_team_name, away_team_name]) AS team_name,
           unnest([home_score, away_score]) AS scored
    FROM matches
    WHERE status = 'FINISHED'
),
model_rows (phase, model, competition_code, goals) AS (
    SELECT phase, unnest(['stg_matches', 'match_facts']), competition_code,
           try(coalesce(home_score, 0) + coalesce(away_score, 0))
    FROM matches
    UNION ALL SELECT phase, 'team_match_results', competition_code, scored FROM results
    UNION ALL SELECT phase, 'cup_team_summary', 'WC', sum(scored) FROM results
              WHERE competition_code = 'WC' GROUP BY phase, team_id, team_name
    UNION ALL SELECT 'before', 'stg_teams', competition_code, 0 FROM raw_teams
    UNION ALL SELECT 'after', 'stg_teams', competition_code, 0 FROM upsert_teams
    UNION ALL SELECT unnest(['before', 'after']), 'stg_standings', competition_code, goals_for
              FROM raw_standings
    UNION ALL SELECT unnest(['before', 'after']), 'stg_scorers', competition_code, goals
              FROM raw_scorers
)
SELECT phase, model, competition_code, count(*) AS row_count,
       coalesce(sum(goals), 0)::BIGINT AS goals
FROM model_rows
GROUP BY ALL
