-- uses: radius_join
SELECT venue_id, town_id AS line_town_id, line, count(*) AS stops,
    first(poi_id ORDER BY round(distance_m, 3), poi_id) AS stop_id,
    first(distance_m ORDER BY round(distance_m, 3), poi_id) AS distance_m
FROM radius_join
JOIN (SELECT DISTINCT id, town_id, unnest(lines) AS line FROM clean_bus_stops) ON id = poi_id
WHERE kind = 'bus_stop' AND line <> ''
GROUP BY venue_id, town_id, line
