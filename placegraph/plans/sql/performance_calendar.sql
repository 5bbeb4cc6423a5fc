-- uses: clean_shows
SELECT id AS show_id, day, town_id, venue_id,
    CASE WHEN regexp_full_match(time_start, '([01]\d|2[0-3]):[0-5]\d')
        THEN day + try_cast(time_start || ':00' AS TIME)
    END AS starts_at,
    CASE WHEN duration_minutes > 0 THEN starts_at + to_minutes(duration_minutes) END AS ends_at
FROM clean_shows
JOIN (SELECT DATE '2026-07-05' + range::INTEGER AS day FROM range(22))
    ON day = date_start OR day BETWEEN date_start AND date_end
