-- uses: checked_places
SELECT b.*, is_newest, is_oldest, in_box, reason,
    struct_pack(
        id, town_id, name := trim(name, ' '), lat, lon, lines, pmr_accessible, shelter,
        real_time_display
    ) AS clean
FROM bronze_bus_stops b
JOIN checked_places p ON p.dataset = 'bus_stops' AND p.record_no = b.record_no
