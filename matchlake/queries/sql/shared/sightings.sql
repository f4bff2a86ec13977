-- The match feed without repeats; n is a sighting's place among those of its match.
SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, feed_id) AS n,
       count(*) OVER (PARTITION BY match_id) AS total
FROM (SELECT DISTINCT * FROM match_feed)
