-- uses: exported_edges
SELECT from_id, to_id, type, min(export_date) AS first_loaded
FROM exported_edges WHERE from_since <= export_date AND to_since <= export_date GROUP BY ALL
