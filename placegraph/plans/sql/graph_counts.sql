-- uses: exported_edges
SELECT export_date, kind, name, count(DISTINCT file_id) AS files, count(*) AS submitted,
    count(DISTINCT id) AS distinct_keys
FROM exported_nodes GROUP BY ALL
UNION ALL
SELECT export_date, 'edge', type, count(DISTINCT file_id), count(*),
    count(DISTINCT (from_id, to_id)) FILTER (from_id IS NOT NULL AND to_id IS NOT NULL)
FROM exported_edges GROUP BY ALL
