-- uses: dated_shows
SELECT unnest(arg_max(clean, snapshot_date)),
    min(snapshot_date) AS first_loaded, max(snapshot_date) AS last_changed
FROM (
    FROM dated_shows
    QUALIFY clean IS DISTINCT FROM lag(clean) OVER (PARTITION BY id ORDER BY snapshot_date)
)
GROUP BY id
