SELECT * REPLACE (
    make_timestamp(epoch_us(logged_at)) AS logged_at,
    if(isfinite(duration_ms), duration_ms, NULL) AS duration_ms
)
FROM (SELECT DISTINCT * FROM api_requests WHERE path <> '/metrics')
