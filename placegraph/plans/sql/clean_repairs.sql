-- uses: checked_records
WITH delivered AS (
    SELECT 'shows' AS dataset, record_no, to_json(b) AS record, ['title', 'category'] AS texts,
        ['date_start', 'date_end', 'duration_minutes', 'price_min', 'price_max', 'remaining_seats']
            AS converted
    FROM bronze_shows b
    UNION ALL SELECT 'venues', record_no, to_json(b), ['name', 'city', 'postal_code'],
        ['capacity', 'pmr_spots']
    FROM bronze_venues b
    UNION ALL SELECT 'parkings', record_no, to_json(b), ['name'], ['capacity', 'hourly_rate']
    FROM (
        SELECT * REPLACE (coalesce(hourly_rate, hourly_rate_eur) AS hourly_rate)
        FROM bronze_parkings
    ) b
    UNION ALL SELECT 'bike_stations', record_no, to_json(b), ['name'],
        ['capacity', 'available_bikes', 'available_docks']
    FROM bronze_bike_stations b
    UNION ALL SELECT 'bus_stops', record_no, to_json(b), ['name'], [] FROM bronze_bus_stops b
), fields AS (
    SELECT dataset, field, list_contains(texts, field) AS is_text,
        record ->> field AS text, doc ->> field AS cleaned
    FROM (SELECT *, unnest(texts || converted) AS field FROM delivered)
    JOIN checked_records USING (dataset, record_no)
    WHERE is_newest AND reason IS NULL
), outcomes AS (
    SELECT *,
        CASE
            WHEN is_text THEN text IS NOT NULL
            WHEN field LIKE 'date%' THEN day IS NOT NULL
            WHEN field IN ('price_min', 'price_max', 'hourly_rate') THEN number IS NOT NULL
            ELSE whole IS NOT NULL
        END AS was_read
    FROM fields LEFT JOIN numbers USING (text) LEFT JOIN dates USING (text)
)
SELECT dataset, field, count(*) AS records,
    count(text) FILTER (NOT was_read) AS unreadable,
    count(cleaned) FILTER (NOT was_read) AS filled,
    count(*) FILTER (is_text AND text <> cleaned) AS trimmed
FROM outcomes GROUP BY ALL
