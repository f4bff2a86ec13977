-- uses: declared_checks, stg_matches, stg_teams, stg_standings, stg_scorers
-- uses: team_match_results, match_facts, cup_team_summary
WITH model_rows (model, row_id, content) AS (
    SELECT 'stg_matches', match_id, to_json(m) FROM stg_matches m
    UNION ALL SELECT 'stg_teams', team_id, to_json(m) FROM stg_teams m
    UNION ALL SELECT 'stg_standings', standing_id, to_json(m) FROM stg_standings m
    UNION ALL SELECT 'stg_scorers', scorer_id, to_json(m) FROM stg_scorers m
    UNION ALL SELECT 'team_match_results', match_id, to_json(m) FROM team_match_results m
    UNION ALL SELECT 'match_facts', match_id, to_json(m) FROM match_facts m
    UNION ALL SELECT 'cup_team_summary', team_id, to_json(m) FROM cup_team_summary m
)
SELECT model, column_name, rule, row_id, content ->> column_name AS bad_value
FROM model_rows JOIN declared_checks USING (model)
QUALIFY CASE rule
    WHEN 'not_null' THEN bad_value IS NULL
    WHEN 'accepted_values' THEN NOT list_contains(accepted, bad_value)
    ELSE count(bad_value) OVER (PARTITION BY model, column_name, rule, bad_value) > 1 END
