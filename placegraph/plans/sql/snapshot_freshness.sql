-- uses: checked_records
SELECT town_id, dataset,
    count(DISTINCT snapshot_date) AS snapshots,
    count(record_no) AS total_rows,
    max(snapshot_date) AS newest_date,
    count(*) FILTER (is_newest) AS newest_rows,
    (max(latest) - max(snapshot_date))::INTEGER AS days_behind
FROM (
    SELECT town_id, unnest(['shows', 'venues', 'parkings', 'bike_stations', 'bus_stops']) AS dataset
    FROM towns
)
LEFT JOIN (
    SELECT *, max(snapshot_date) OVER (PARTITION BY dataset) AS latest FROM checked_records
) USING (town_id, dataset)
GROUP BY ALL
