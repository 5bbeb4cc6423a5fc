-- uses: radius_join
SELECT id AS venue_id,
    coalesce(list(poi_id ORDER BY poi_id) FILTER (kind = 'parking'), []) AS nearby_parkings,
    coalesce(list(poi_id ORDER BY poi_id) FILTER (kind = 'bike_station'), [])
        AS nearby_bike_stations,
    coalesce(list(poi_id ORDER BY poi_id) FILTER (kind = 'bus_stop'), []) AS nearby_bus_stops
FROM clean_venues LEFT JOIN radius_join ON radius_join.venue_id = id
GROUP BY id
