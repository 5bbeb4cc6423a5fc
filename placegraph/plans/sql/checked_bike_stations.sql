-- uses: numbers, checked_places
SELECT b.*, is_newest, is_oldest, in_box, reason,
    size.whole AS places, parked.whole AS bikes, free.whole AS docks,
    struct_pack(
        id, town_id, name := trim(name, ' '), lat, lon, capacity := size.whole,
        available_bikes := parked.whole,
        available_docks := CASE
            WHEN available_docks IS NULL THEN try_cast(size.whole::BIGINT - parked.whole AS INTEGER)
            ELSE free.whole
        END,
        network, pmr_accessible
    ) AS clean
FROM bronze_bike_stations b
JOIN checked_places p ON p.dataset = 'bike_stations' AND p.record_no = b.record_no
LEFT JOIN numbers size ON size.text = capacity
LEFT JOIN numbers parked ON parked.text = available_bikes
LEFT JOIN numbers free ON free.text = available_docks
