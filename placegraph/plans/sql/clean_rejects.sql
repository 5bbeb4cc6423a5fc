-- uses: checked_records
SELECT dataset, record_no, town_id, id, coalesce(reason, 'duplicate') AS reason,
    CASE WHEN reason IS NULL THEN winner END AS kept_record_no
FROM (
    SELECT *, min(record_no) FILTER (reason IS NULL) OVER (PARTITION BY dataset, id) AS winner
    FROM checked_records WHERE is_newest
)
WHERE record_no IS DISTINCT FROM winner
