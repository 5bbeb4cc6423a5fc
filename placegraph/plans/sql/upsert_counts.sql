-- uses: checked_records
WITH batches AS (
    SELECT dataset, snapshot_date, arg_min(doc::VARCHAR, record_no) AS document,
        lag(document) OVER (PARTITION BY dataset, id ORDER BY snapshot_date) AS stored
    FROM checked_records WHERE reason IS NULL GROUP BY dataset, snapshot_date, id
)
SELECT coalesce(dataset, 'total') AS collection, snapshot_date,
    count(document) FILTER (stored IS NULL) AS inserted,
    count(*) FILTER (stored <> document) AS modified,
    count(*) FILTER (stored = document) AS unchanged,
    inserted + modified AS affected
FROM (SELECT DISTINCT dataset, snapshot_date FROM checked_records)
LEFT JOIN batches USING (dataset, snapshot_date)
GROUP BY snapshot_date, ROLLUP (dataset)
