-- Every numeric text in Bronze that can be read, with its value.
SELECT text, number, try_cast(trunc(number) AS INTEGER) AS whole
FROM (
    SELECT DISTINCT text, try_cast(trim(text, ' ') AS DOUBLE) AS number
    FROM (
        SELECT unnest([duration_minutes, price_min, price_max, remaining_seats]) AS text
        FROM bronze_shows
        UNION SELECT unnest([capacity, pmr_spots]) FROM bronze_venues
        UNION SELECT unnest([capacity, hourly_rate, hourly_rate_eur]) FROM bronze_parkings
        UNION SELECT unnest([capacity, available_bikes, available_docks]) FROM bronze_bike_stations
    )
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
WHERE isfinite(number)
