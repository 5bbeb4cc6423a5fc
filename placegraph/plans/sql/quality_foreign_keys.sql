-- uses: clean_shows, clean_venues
SELECT venue_id, count(*) AS shows, min(id) AS first_show_id,
    CASE
        WHEN venue_id IN (SELECT id FROM checked_venues WHERE is_newest) THEN 'rejected'
        WHEN venue_id IN (SELECT id FROM bronze_venues) THEN 'withdrawn'
        ELSE 'unknown'
    END AS cause
FROM clean_shows WHERE venue_id NOT IN (SELECT id FROM clean_venues) GROUP BY venue_id
