-- uses: radius_join, station_readings
SELECT venue_id, count(*) AS stations, sum(available_bikes)::BIGINT AS bikes,
    sum(bike_stands - available_bikes)::BIGINT AS free_stands, min(polled_at) AS oldest_polled_at
FROM radius_join
JOIN (
    FROM station_readings QUALIFY polled_at = max(polled_at) OVER (PARTITION BY station_id)
) ON station_id = poi_id
WHERE kind = 'bike_station' GROUP BY ALL
