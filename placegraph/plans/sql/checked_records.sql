-- uses: checked_shows, checked_venues, checked_parkings, checked_bike_stations, checked_bus_stops
-- The records of all five datasets, each clean row as a JSON document.
SELECT dataset, record_no, town_id, snapshot_date, id, lat, lon, is_newest, is_oldest, reason, doc
FROM (
    SELECT 'shows' AS dataset, * EXCLUDE clean, to_json(clean) AS doc FROM checked_shows
    UNION ALL BY NAME
    SELECT 'venues' AS dataset, * EXCLUDE clean, to_json(clean) AS doc FROM checked_venues
    UNION ALL BY NAME
    SELECT 'parkings' AS dataset, * EXCLUDE clean, to_json(clean) AS doc FROM checked_parkings
    UNION ALL BY NAME
    SELECT 'bike_stations' AS dataset, * EXCLUDE clean, to_json(clean) AS doc
    FROM checked_bike_stations
    UNION ALL BY NAME
    SELECT 'bus_stops' AS dataset, * EXCLUDE clean, to_json(clean) AS doc FROM checked_bus_stops
)
