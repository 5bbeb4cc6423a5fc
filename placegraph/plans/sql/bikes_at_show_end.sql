-- uses: timed_performances, radius_join, station_readings
SELECT show_id, day, venue_id, ends_at, count(*) AS stations,
    count(*) FILTER (polled_at >= ends_at - INTERVAL 2 HOUR) AS reporting,
    (sum(available_bikes) FILTER (polled_at >= ends_at - INTERVAL 2 HOUR))::BIGINT AS bikes
FROM timed_performances JOIN radius_join USING (venue_id)
ASOF LEFT JOIN station_readings ON station_id = poi_id AND ends_at >= polled_at
WHERE kind = 'bike_station' GROUP BY ALL
