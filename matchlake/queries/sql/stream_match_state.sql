-- uses: sightings
SELECT match_id, competition_code, utc_date, status, home_score, away_score, winner,
       feed_id AS last_feed_id, min(fetched_at) OVER seen AS first_seen_at,
       fetched_at AS last_seen_at,
       min(fetched_at) FILTER (status = 'FINISHED') OVER seen AS first_finished_at,
       total AS sightings
FROM sightings
WINDOW seen AS (PARTITION BY match_id)
QUALIFY n = total
