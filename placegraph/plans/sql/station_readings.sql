SELECT station_id, make_timestamp(epoch_us(polled_at)) AS polled_at, bike_stands, available_bikes
FROM station_polls WHERE bike_stands > 0 AND available_bikes BETWEEN 0 AND bike_stands
QUALIFY row_number() OVER (PARTITION BY station_id, polled_at ORDER BY poll_id DESC) = 1
