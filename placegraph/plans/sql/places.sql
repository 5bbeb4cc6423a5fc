-- uses: clean_venues, clean_parkings, clean_bike_stations, clean_bus_stops
SELECT 'venue' AS kind, id, lat, lon FROM clean_venues
UNION ALL SELECT 'parking', id, lat, lon FROM clean_parkings
UNION ALL SELECT 'bike_station', id, lat, lon FROM clean_bike_stations
UNION ALL SELECT 'bus_stop', id, lat, lon FROM clean_bus_stops
