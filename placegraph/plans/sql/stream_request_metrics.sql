-- uses: user_requests
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM user_requests)
GROUP BY ALL
