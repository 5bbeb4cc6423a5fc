-- uses: checked_records
WITH required AS (
    SELECT 'shows' AS dataset, record_no, to_json(b) AS record, unnest([
        'id', 'external_id', 'title', 'category', 'venue_id', 'date_start', 'date_end',
        'time_start', 'duration_minutes', 'price_min', 'price_max', 'remaining_seats',
        'pmr_accessible']) AS field
    FROM bronze_shows b
    UNION ALL SELECT 'venues', record_no, to_json(b), unnest([
        'id', 'name', 'address', 'city', 'lat', 'lon', 'type', 'capacity', 'pmr_accessible'])
    FROM bronze_venues b
    UNION ALL SELECT 'parkings', record_no, to_json(b), unnest([
        'id', 'name', 'address', 'lat', 'lon', 'capacity', 'pmr_spots', 'hourly_rate_eur',
        'open_24h'])
    FROM bronze_parkings b
    UNION ALL SELECT 'bike_stations', record_no, to_json(b), unnest([
        'id', 'name', 'lat', 'lon', 'capacity', 'available_bikes', 'available_docks'])
    FROM bronze_bike_stations b
    UNION ALL SELECT 'bus_stops', record_no, to_json(b), unnest([
        'id', 'name', 'lat', 'lon', 'lines', 'pmr_accessible', 'shelter'])
    FROM bronze_bus_stops b
)
SELECT dataset, field, count(*) AS checked, count(*) - count(record ->> field) AS violations
FROM required JOIN checked_records USING (dataset, record_no)
WHERE is_newest GROUP BY ALL
