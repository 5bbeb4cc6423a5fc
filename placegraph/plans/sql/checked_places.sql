-- Every Bronze place with the reason to reject it, if any.
SELECT dataset, record_no,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY dataset, town_id) AS is_newest,
    snapshot_date = min(snapshot_date) OVER (PARTITION BY dataset, town_id) AS is_oldest,
    coalesce(lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max, false) AS in_box,
    CASE
        WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
        WHEN NOT in_box THEN 'outside_box'
        WHEN id IS NULL THEN 'null_id'
        WHEN coalesce(trim(p.name, ' '), '') = '' THEN 'blank_name'
    END AS reason
FROM (
    SELECT 'venues' AS dataset, * FROM bronze_venues
    UNION ALL BY NAME SELECT 'parkings' AS dataset, * FROM bronze_parkings
    UNION ALL BY NAME SELECT 'bike_stations' AS dataset, * FROM bronze_bike_stations
    UNION ALL BY NAME SELECT 'bus_stops' AS dataset, * FROM bronze_bus_stops
) p
LEFT JOIN towns USING (town_id)
