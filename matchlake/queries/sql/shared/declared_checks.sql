SELECT model, column_name, unnest(rules) AS rule, accepted
FROM (VALUES
    ('stg_matches', 'match_id', ['unique', 'not_null'], NULL),
    ('stg_matches', 'competition_code', ['not_null'], NULL),
    ('stg_matches', 'status', ['accepted_values'],
     ['SCHEDULED', 'LIVE', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED', 'CANCELLED', 'SUSPENDED',
      'TIMED']),
    ('stg_teams', 'team_id', ['unique', 'not_null'], NULL),
    ('stg_teams', 'team_name', ['not_null'], NULL),
    ('stg_standings', 'standing_id', ['unique', 'not_null'], NULL),
    ('stg_scorers', 'scorer_id', ['unique', 'not_null'], NULL),
    ('stg_scorers', 'goals', ['not_null'], NULL),
    ('team_match_results', 'team_id', ['not_null'], NULL),
    ('team_match_results', 'result', ['not_null', 'accepted_values'], ['WIN', 'DRAW', 'LOSS']),
    ('team_match_results', 'points_earned', ['not_null'], NULL),
    ('match_facts', 'match_id', ['unique', 'not_null'], NULL),
    ('cup_team_summary', 'team_id', ['unique', 'not_null'], NULL),
    ('cup_team_summary', 'total_points', ['not_null'], NULL)
) AS checks (model, column_name, rules, accepted)
