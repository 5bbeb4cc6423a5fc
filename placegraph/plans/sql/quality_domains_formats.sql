-- uses: checked_records, category_weights
WITH outcomes (dataset, is_newest, field, holds) AS (
    SELECT 'shows', is_newest,
        unnest(['category', 'date_start', 'date_end', 'time_start', 'pmr_accessible']),
        unnest([
            weight IS NOT NULL,
            regexp_full_match(date_start, '\d{4}-\d\d-\d\d'),
            regexp_full_match(date_end, '\d{4}-\d\d-\d\d'),
            regexp_full_match(time_start, '\d\d:\d\d'),
            pmr_accessible IS NOT NULL
        ])
    FROM checked_shows LEFT JOIN category_weights USING (category)
    UNION ALL SELECT 'venues', is_newest, unnest(['city', 'postal_code', 'pmr_accessible']),
        unnest([city = towns.name, v.postal_code = towns.postal_code, pmr_accessible IS NOT NULL])
    FROM checked_venues v LEFT JOIN towns USING (town_id)
    UNION ALL SELECT 'parkings', is_newest, 'open_24h', open_24h IS NOT NULL FROM checked_parkings
    UNION ALL SELECT 'bike_stations', is_newest, 'network', network = bike_network
    FROM checked_bike_stations LEFT JOIN towns USING (town_id)
    UNION ALL SELECT 'bus_stops', is_newest, 'lines', len(lines) > 0 FROM checked_bus_stops
)
SELECT dataset, field, count(*) AS checked, count(*) FILTER (holds IS NOT TRUE) AS violations
FROM outcomes WHERE is_newest GROUP BY ALL
