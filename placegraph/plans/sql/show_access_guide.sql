-- uses: clean_shows, radius_join
WITH service AS (
    SELECT v.id AS venue_id, v.name AS venue_name, v.lat AS venue_lat, v.lon AS venue_lon,
        count(*) FILTER (kind = 'parking') AS parkings,
        count(*) FILTER (kind = 'bike_station') AS bike_stations,
        count(*) FILTER (kind = 'bus_stop') AS bus_stops,
        coalesce(sum(p.capacity), 0)::BIGINT AS parking_places,
        min(p.hourly_rate) AS cheapest_rate,
        min(walk_minutes) FILTER (kind = 'bus_stop') AS stop_walk_minutes
    FROM clean_venues v
    LEFT JOIN radius_join r ON r.venue_id = v.id
    LEFT JOIN clean_parkings p ON p.id = if(kind = 'parking', poi_id, NULL)
    GROUP BY ALL
)
SELECT id, title, venue_id, service.* EXCLUDE venue_id
FROM clean_shows LEFT JOIN service USING (venue_id)
