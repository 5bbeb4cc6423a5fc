-- uses: places, shows_enriched
SELECT cell_size,
    floor(round(lat * 1e6) / cell_size)::INTEGER AS cell_y,
    floor(round(lon * 1e6) / cell_size)::INTEGER AS cell_x,
    count(*) FILTER (kind = 'show') AS shows,
    count(*) FILTER (kind = 'venue') AS venues,
    count(*) FILTER (kind = 'parking') AS parkings,
    count(*) FILTER (kind = 'bike_station') AS bike_stations,
    count(*) FILTER (kind = 'bus_stop') AS bus_stops
FROM (
    SELECT *, unnest([100000, 10000, 1000]) AS cell_size
    FROM (FROM places UNION ALL SELECT 'show', id, venue_lat, venue_lon FROM shows_enriched)
)
WHERE lat IS NOT NULL
GROUP BY ALL
