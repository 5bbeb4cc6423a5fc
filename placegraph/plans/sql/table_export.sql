-- uses: clean_shows, clean_venues, clean_parkings, clean_bike_stations, clean_bus_stops
SELECT unnest(['json', 'csv']) AS format, dataset, id, coalesce(name, title) AS name, address,
    lat, lon, pmr_accessible, lines
FROM (
    SELECT 'shows' AS dataset, * FROM clean_shows
    UNION ALL BY NAME SELECT 'venues' AS dataset, * FROM clean_venues
    UNION ALL BY NAME SELECT 'parkings' AS dataset, * FROM clean_parkings
    UNION ALL BY NAME SELECT 'bike_stations' AS dataset, * FROM clean_bike_stations
    UNION ALL BY NAME SELECT 'bus_stops' AS dataset, * FROM clean_bus_stops
)
