-- uses: distances
SELECT venue_id AS venue_a, poi_id AS venue_b, distance_m, distance_m / 80 AS walk_minutes
FROM distances WHERE kind = 'venue' AND venue_id < poi_id AND distance_m <= 500
