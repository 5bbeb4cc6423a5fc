-- uses: first_and_last_pairs
WITH lasting AS (SELECT dataset, id FROM first_and_last_records GROUP BY ALL HAVING count(*) = 2)
SELECT venue_id, rtrim(pair.dataset, 's') AS kind, poi_id,
    CASE min(side) WHEN 'new' THEN 'added' ELSE 'removed' END AS change,
    CASE WHEN v.id IS NULL THEN 'venue' WHEN p.id IS NULL THEN 'poi' ELSE 'moved' END AS cause
FROM first_and_last_pairs pair
LEFT JOIN lasting v ON v.dataset = 'venues' AND v.id = venue_id
LEFT JOIN lasting p ON p.dataset = pair.dataset AND p.id = poi_id
GROUP BY ALL HAVING count(*) = 1
