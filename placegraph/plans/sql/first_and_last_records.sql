-- uses: checked_records
-- The clean rows of each town's oldest snapshots (side old) and of its newest (side new).
SELECT *
FROM (
    SELECT 'old' AS side, * FROM checked_records WHERE is_oldest
    UNION ALL SELECT 'new', * FROM checked_records WHERE is_newest
)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY side, dataset, id ORDER BY record_no) = 1
