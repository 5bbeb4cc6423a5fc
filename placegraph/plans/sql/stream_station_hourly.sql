SELECT town_id, date_trunc('hour', make_timestamp(epoch_us(polled_at))) AS hour_start,
    count(*) FILTER (sort = 'valid') AS valid_polls,
    count(*) FILTER (sort = 'invalid') AS invalid_polls,
    count(*) FILTER (sort = 'late') AS late_polls,
    count(*) FILTER (sort = 'valid' AND available_bikes = 0) AS empty_polls,
    avg(available_bikes / bike_stands) FILTER (sort = 'valid') AS mean_fill
FROM (
    SELECT DISTINCT *,
        CASE
            WHEN epoch_us(received_at) - epoch_us(polled_at) > 7200e6 THEN 'late'
            WHEN bike_stands > 0 AND available_bikes BETWEEN 0 AND bike_stands THEN 'valid'
            ELSE 'invalid'
        END AS sort
    FROM station_polls
)
GROUP BY ALL
