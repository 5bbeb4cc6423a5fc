-- uses: checked_records
SELECT dataset, field, coalesce(sum(copies), 0)::BIGINT AS checked,
    checked - count(value) AS violations, count(*) FILTER (copies > 1) AS repeated_values
FROM (
    SELECT dataset, 'id' AS field, id AS value, count(id) AS copies
    FROM checked_records WHERE is_newest GROUP BY ALL
    UNION ALL
    SELECT 'shows', 'external_id', external_id, count(external_id)
    FROM checked_shows WHERE is_newest GROUP BY ALL
)
GROUP BY dataset, field
