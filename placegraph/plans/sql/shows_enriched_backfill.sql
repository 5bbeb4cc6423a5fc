-- uses: dated_shows, venue_history
SELECT snapshot_date, s.id, s.title, s.venue_id, version AS venue_version, name AS venue_name,
    address AS venue_address, lat AS venue_lat, lon AS venue_lon,
    v.pmr_accessible AS venue_pmr_accessible, capacity AS venue_capacity
FROM (SELECT snapshot_date, clean.* FROM dated_shows) s
ASOF LEFT JOIN venue_history v ON v.id = s.venue_id AND snapshot_date >= valid_from
