-- uses: first_and_last_records
SELECT side, v.id AS venue_id, p.dataset, p.id AS poi_id
FROM first_and_last_records v JOIN first_and_last_records p USING (side)
WHERE v.dataset = 'venues' AND p.dataset IN ('parkings', 'bike_stations', 'bus_stops')
    AND 500 >= 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(p.lat - v.lat) / 2) ** 2
        + cos(radians(v.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - v.lon) / 2) ** 2
    )))
