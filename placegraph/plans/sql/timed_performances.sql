-- uses: performance_calendar, clean_venues
SELECT p.*, remaining_seats
FROM performance_calendar p JOIN clean_shows ON id = show_id
WHERE ends_at IS NOT NULL AND p.venue_id IN (SELECT id FROM clean_venues)
