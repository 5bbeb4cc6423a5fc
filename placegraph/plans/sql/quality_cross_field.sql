-- uses: checked_shows, checked_venues, checked_bike_stations
SELECT 'shows' AS dataset, 'date_order' AS rule, record_no, town_id, id
FROM checked_shows WHERE is_newest AND first_day > last_day
UNION ALL SELECT 'shows', 'price_order', record_no, town_id, id
FROM checked_shows WHERE is_newest AND low_price > high_price
UNION ALL SELECT 'venues', 'pmr_spots', record_no, town_id, id
FROM checked_venues WHERE is_newest AND pmr_accessible IS NOT TRUE AND pmr_places <> 0
UNION ALL SELECT 'bike_stations', 'dock_sum', record_no, town_id, id
FROM checked_bike_stations WHERE is_newest AND bikes::BIGINT + docks <> places
