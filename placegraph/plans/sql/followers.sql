-- uses: timed_performances, distances
-- Every performance with each one that can follow it on foot.
SELECT a.show_id, a.day, b.show_id AS next_show_id, b.venue_id AS next_venue_id,
    b.starts_at AS next_starts_at, walk_minutes
FROM timed_performances a
JOIN (
    SELECT *, ceil(distance_m / 80)::INTEGER AS walk_minutes
    FROM distances WHERE kind = 'venue' AND distance_m <= 500
) USING (venue_id)
JOIN timed_performances b ON b.venue_id = poi_id AND b.day = a.day
WHERE b.remaining_seats > 0 AND b.starts_at >= a.ends_at + to_minutes(walk_minutes)
