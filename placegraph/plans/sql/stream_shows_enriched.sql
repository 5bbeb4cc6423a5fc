-- uses: checked_shows, clean_venues
SELECT s.*, v.name AS venue_name, v.address AS venue_address, v.lat AS venue_lat,
    v.lon AS venue_lon, v.pmr_accessible AS venue_pmr_accessible, v.capacity AS venue_capacity
FROM (
    SELECT clean.*, snapshot_date FROM checked_shows WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, record_no) = 1
) s
LEFT JOIN clean_venues v ON v.id = s.venue_id
