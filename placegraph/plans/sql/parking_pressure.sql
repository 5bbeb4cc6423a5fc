-- uses: performance_calendar, radius_join
SELECT parking_id, day, count(*) AS performances, sum(share) AS visitors,
    sum(share) / capacity AS visitors_per_place
FROM (
    SELECT p.id AS parking_id, day, p.capacity,
        greatest(v.capacity::DOUBLE - s.remaining_seats, 0) * p.capacity
            / sum(p.capacity) OVER (PARTITION BY show_id, day) AS share
    FROM performance_calendar
    JOIN clean_shows s ON s.id = show_id
    JOIN clean_venues v ON v.id = s.venue_id
    JOIN radius_join r ON r.venue_id = v.id AND kind = 'parking'
    JOIN clean_parkings p ON p.id = poi_id AND p.capacity > 0
)
GROUP BY parking_id, day, capacity
