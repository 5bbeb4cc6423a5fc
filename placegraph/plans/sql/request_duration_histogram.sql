-- uses: user_requests
SELECT method, path, le, count(*) FILTER (duration_ms <= 1000 * le::DOUBLE) AS bucket_count,
    count(*) AS request_count, sum(duration_ms) / 1000 AS sum_seconds
FROM (
    SELECT *, unnest([
        '0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '+Inf'
    ]) AS le
    FROM user_requests WHERE duration_ms IS NOT NULL
)
GROUP BY ALL
