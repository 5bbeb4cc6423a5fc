-- uses: performance_calendar
SELECT
    CASE grouping(s.town_id, day, category)
        WHEN 1 THEN 'town_day' WHEN 3 THEN 'town' WHEN 4 THEN 'day_category'
        WHEN 6 THEN 'category' ELSE 'all'
    END AS level,
    s.town_id, day, category, count(*) AS performances, count(DISTINCT id) AS shows,
    count(DISTINCT s.venue_id) AS venues,
    count(*) FILTER (price_min = 0 AND price_max = 0) AS free_performances,
    median(price_min) AS median_price
FROM performance_calendar JOIN clean_shows s ON id = show_id
GROUP BY GROUPING SETS ((s.town_id, day), (s.town_id), (day, category), (category), ())
HAVING count(*) > 0
