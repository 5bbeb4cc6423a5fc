-- uses: timed_performances
SELECT a.show_id, a.day, venue_id, a.starts_at, a.ends_at, count(*) AS clashes,
    count(*) FILTER (b.starts_at <= a.starts_at) AS running_at_start
FROM timed_performances a JOIN timed_performances b USING (venue_id)
WHERE a.starts_at < b.ends_at AND b.starts_at < a.ends_at
    AND (a.show_id <> b.show_id OR a.day <> b.day)
GROUP BY ALL
