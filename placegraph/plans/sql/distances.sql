-- uses: places
-- The brute-force distance from every venue to every place, other venues included.
SELECT v.id AS venue_id, p.kind, p.id AS poi_id,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(p.lat - v.lat) / 2) ** 2
        + cos(radians(v.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - v.lon) / 2) ** 2
    ))) AS distance_m
FROM places v JOIN places p ON v.kind = 'venue'
