-- uses: sightings
SELECT b.feed_id, b.match_id, b.competition_code, a.status AS old_status, b.status AS new_status,
       a.fetched_at AS previous_seen_at, b.fetched_at AS changed_at
FROM sightings a JOIN sightings b ON a.match_id = b.match_id AND a.n + 1 = b.n
WHERE a.status IS DISTINCT FROM b.status
