-- uses: checked_records
WITH hits AS (
    SELECT town_id, dataset AS rule, record_no FROM checked_records WHERE is_newest
    UNION ALL SELECT town_id, 'free_shows', record_no
    FROM checked_shows WHERE is_newest AND low_price = 0 AND high_price = 0
    UNION ALL SELECT town_id, 'free_parkings', record_no
    FROM checked_parkings WHERE is_newest AND rate = 0
    UNION ALL SELECT town_id, 'large_parkings', record_no
    FROM checked_parkings WHERE is_newest AND places >= 1000
)
SELECT town_id, rule, count(record_no) AS observed, expected, observed >= expected AS passed
FROM (
    SELECT town_id,
        unnest([
            'shows', 'venues', 'parkings', 'bike_stations', 'bus_stops',
            'free_shows', 'free_parkings', 'large_parkings'
        ]) AS rule,
        unnest([60, 25, 15, 12, 8, 2, 1, 1])::BIGINT AS expected
    FROM towns
)
LEFT JOIN hits USING (town_id, rule)
GROUP BY town_id, rule, expected
