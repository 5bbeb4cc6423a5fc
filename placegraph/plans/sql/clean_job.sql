-- uses: checked_records, clean_rejects
SELECT dataset, c.town_id, snapshot_date, count(*) AS rows_read,
    count(c.reason) AS rows_invalid,
    count(kept_record_no) AS rows_duplicate,
    count(*) FILTER (r.reason IS NULL) AS rows_written
FROM checked_records c LEFT JOIN clean_rejects r USING (dataset, record_no)
WHERE is_newest
GROUP BY ALL
