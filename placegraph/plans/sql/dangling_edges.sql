-- uses: exported_edges
SELECT file_id, position, export_date, from_id, to_id, type,
    CASE
        WHEN from_since <= export_date THEN 'to' WHEN to_since <= export_date THEN 'from'
        ELSE 'both'
    END AS missing
FROM exported_edges WHERE (from_since <= export_date AND to_since <= export_date) IS NOT TRUE
