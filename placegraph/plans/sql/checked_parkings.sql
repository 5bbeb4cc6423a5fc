-- uses: numbers, checked_places
SELECT b.*, is_newest, is_oldest, in_box, reason, size.whole AS places, price.number AS rate,
    struct_pack(
        id, town_id, name := trim(name, ' '), lat, lon, capacity := coalesce(size.whole, 0),
        hourly_rate := coalesce(price.number, 0), open_24h, pmr_spots, type
    ) AS clean
FROM bronze_parkings b
JOIN checked_places p ON p.dataset = 'parkings' AND p.record_no = b.record_no
LEFT JOIN numbers size ON size.text = capacity
LEFT JOIN numbers price ON price.text = coalesce(hourly_rate, hourly_rate_eur)
