-- uses: numbers, checked_places
SELECT b.*, is_newest, is_oldest, in_box, reason, size.whole AS places, spots.whole AS pmr_places,
    struct_pack(
        id, town_id, name := trim(b.name, ' '), address, city := coalesce(city, towns.name),
        postal_code := coalesce(b.postal_code, towns.postal_code), lat, lon, type,
        capacity := coalesce(size.whole, 0), pmr_accessible,
        pmr_spots := coalesce(spots.whole, 0), phone, website
    ) AS clean
FROM bronze_venues b
JOIN checked_places p ON p.dataset = 'venues' AND p.record_no = b.record_no
LEFT JOIN towns USING (town_id)
LEFT JOIN numbers size ON size.text = capacity
LEFT JOIN numbers spots ON spots.text = pmr_spots
