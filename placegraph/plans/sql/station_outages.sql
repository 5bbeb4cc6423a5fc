-- uses: station_readings
WITH states AS (
    SELECT *,
        CASE available_bikes WHEN 0 THEN 'empty' WHEN bike_stands THEN 'full' END AS state,
        lead(polled_at) OVER in_time AS next_at,
        row_number() OVER in_time
            - row_number() OVER (PARTITION BY station_id, state ORDER BY polled_at) AS run
    FROM station_readings WINDOW in_time AS (PARTITION BY station_id ORDER BY polled_at)
)
SELECT station_id, min(polled_at) AS started_at, state, max(polled_at) AS last_seen_at,
    arg_max_null(next_at, polled_at) AS ended_at, count(*) AS readings
FROM states WHERE state IS NOT NULL GROUP BY station_id, state, run
