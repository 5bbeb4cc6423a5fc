-- uses: numbers, dates
-- Every Bronze show with its values as read, its clean row and the reason to reject it, if any.
SELECT b.*,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY town_id) AS is_newest,
    snapshot_date = min(snapshot_date) OVER (PARTITION BY town_id) AS is_oldest,
    opens.day AS first_day, closes.day AS last_day, duration.whole AS minutes,
    low.number AS low_price, high.number AS high_price, places.whole AS seats,
    struct_pack(
        id, town_id, external_id, title := trim(title, ' '), category := trim(category, ' '),
        venue_id, date_start := opens.day, date_end := closes.day, time_start,
        duration_minutes := duration.whole, price_min := coalesce(low.number, 0),
        price_max := coalesce(high.number, 0), remaining_seats := coalesce(places.whole, 0),
        language, pmr_accessible, surtitled
    ) AS clean,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN coalesce(trim(title, ' '), '') = '' THEN 'blank_name'
        WHEN opens.day IS NULL THEN 'bad_date'
        WHEN venue_id IS NULL THEN 'null_venue'
    END AS reason
FROM bronze_shows b
LEFT JOIN dates opens ON opens.text = date_start
LEFT JOIN dates closes ON closes.text = date_end
LEFT JOIN numbers duration ON duration.text = duration_minutes
LEFT JOIN numbers low ON low.text = price_min
LEFT JOIN numbers high ON high.text = price_max
LEFT JOIN numbers places ON places.text = remaining_seats
