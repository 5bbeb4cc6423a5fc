-- uses: clean_shows, radius_join
WITH arrivals AS (
    FROM radius_join
    WHERE kind = 'parking' AND poi_id IN (SELECT id FROM clean_parkings WHERE pmr_spots > 0)
        OR kind = 'bus_stop' AND poi_id IN (SELECT id FROM clean_bus_stops WHERE pmr_accessible)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY venue_id ORDER BY round(distance_m, 3), kind, poi_id
    )
)
SELECT s.id, s.venue_id,
    CASE
        WHEN s.pmr_accessible IS NOT TRUE THEN 'show_not_accessible'
        WHEN v.id IS NULL THEN 'venue_unknown'
        WHEN v.pmr_accessible IS NOT TRUE THEN 'venue_not_accessible'
        WHEN poi_id IS NULL THEN 'no_arrival_point'
        ELSE 'accessible'
    END AS status,
    if(status = 'accessible', kind, NULL) AS arrival_kind,
    if(status = 'accessible', poi_id, NULL) AS arrival_id,
    if(status = 'accessible', distance_m, NULL) AS distance_m
FROM clean_shows s
LEFT JOIN clean_venues v ON v.id = s.venue_id
LEFT JOIN arrivals USING (venue_id)
