-- uses: sightings
WITH days AS (
    SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))
               ::DATE AS as_of_date
    FROM match_feed
),
states AS (
    FROM days JOIN sightings ON fetched_at::DATE <= as_of_date
    QUALIFY n = max(n) OVER (PARTITION BY as_of_date, match_id)
)
SELECT as_of_date, competition_code, status, count(*) AS match_count,
       (sum(coalesce(home_score, 0)) + sum(coalesce(away_score, 0)))::BIGINT AS total_goals
FROM states
GROUP BY ALL
