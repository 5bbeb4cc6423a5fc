SELECT station_id, moment AS silent_from,
    lead(moment) OVER (PARTITION BY station_id ORDER BY moment) AS resumed_at
FROM (SELECT DISTINCT station_id, make_timestamp(epoch_us(polled_at)) AS moment FROM station_polls)
QUALIFY coalesce(resumed_at, max(moment) OVER ()) > moment + INTERVAL 3 HOUR
