-- uses: followers
SELECT show_id, day,
    row_number() OVER (
        PARTITION BY show_id, day ORDER BY next_starts_at, walk_minutes, next_show_id
    )::INTEGER AS rank,
    next_show_id, next_venue_id, next_starts_at, walk_minutes
FROM followers QUALIFY rank <= 3
