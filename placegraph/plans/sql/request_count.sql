-- uses: user_requests
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS requests,
    (sum(count(*)) OVER (ORDER BY hour_start))::BIGINT AS running_total
FROM user_requests GROUP BY hour_start
