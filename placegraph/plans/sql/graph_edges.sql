-- uses: clean_shows, radius_join
SELECT id AS from_id, venue_id AS to_id, 'EVENT_AT_VENUE' AS type
FROM clean_shows WHERE venue_id <> ''
UNION ALL SELECT venue_id, poi_id, 'VENUE_NEAR_' || upper(kind) FROM radius_join
