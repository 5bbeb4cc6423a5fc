-- uses: clean_shows, category_weights
WITH filed AS (
    SELECT town_id, if(weight IS NULL, 'other', category) AS filed_under
    FROM clean_shows LEFT JOIN category_weights USING (category)
)
SELECT town_id, category, count(*) FILTER (filed_under = category) AS shows,
    shows / count(*) AS share, count(*) * weight / 60 AS expected
FROM filed, (FROM category_weights UNION ALL SELECT 'other', 0)
GROUP BY town_id, category, weight
