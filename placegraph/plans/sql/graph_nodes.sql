-- uses: clean_shows, clean_venues, clean_parkings, clean_bike_stations, clean_bus_stops
SELECT 'Event' AS label, id, title, category, date_start, date_end, price_min, price_max,
    pmr_accessible
FROM clean_shows
UNION ALL BY NAME
SELECT 'Venue' AS label, id, name, address, lat, lon, capacity, pmr_accessible FROM clean_venues
UNION ALL BY NAME
SELECT 'Parking' AS label, id, name, lat, lon, capacity, hourly_rate, open_24h FROM clean_parkings
UNION ALL BY NAME
SELECT 'BikeStation' AS label, id, name, lat, lon, available_bikes, capacity
FROM clean_bike_stations
UNION ALL BY NAME
SELECT 'BusStop' AS label, id, name, lat, lon, coalesce(lines, []) AS lines, pmr_accessible
FROM clean_bus_stops
