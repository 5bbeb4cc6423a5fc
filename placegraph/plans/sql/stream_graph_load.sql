-- uses: exported_edges
SELECT from_id, to_id, type,
    if(from_since IS NULL OR to_since IS NULL, 'pending', 'linked') AS status,
    count(*) AS times_given
FROM exported_edges WHERE from_id IS NOT NULL AND to_id IS NOT NULL GROUP BY ALL
