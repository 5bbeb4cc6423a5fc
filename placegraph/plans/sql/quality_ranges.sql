-- uses: checked_records
WITH outcomes (dataset, is_newest, field, holds) AS (
    SELECT dataset, is_newest, 'coordinates', if(reason = 'no_coordinates', NULL, in_box)
    FROM checked_places
    UNION ALL SELECT 'venues', is_newest, 'capacity', places > 0 FROM checked_venues
    UNION ALL SELECT 'parkings', is_newest, 'capacity', places > 0 FROM checked_parkings
    UNION ALL SELECT 'parkings', is_newest, 'hourly_rate', rate >= 0 FROM checked_parkings
    UNION ALL SELECT 'bike_stations', is_newest, 'available_bikes', bikes >= 0
    FROM checked_bike_stations
    UNION ALL SELECT 'shows', is_newest,
        unnest(['duration_minutes', 'price_min', 'remaining_seats', 'date_start', 'date_end']),
        unnest([
            minutes > 0, low_price >= 0, seats >= 0,
            first_day BETWEEN '2026-07-05' AND '2026-07-26',
            last_day BETWEEN '2026-07-05' AND '2026-07-26'
        ])
    FROM checked_shows
)
SELECT dataset, field, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations
FROM outcomes WHERE is_newest GROUP BY ALL
