-- uses: checked_parkings
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY town_id ORDER BY snapshot_date) AS snapshot_no
    FROM checked_parkings
), listed AS (
    SELECT *, count(*) OVER (PARTITION BY town_id, snapshot_no, name, lat, lon) AS lookalikes
    FROM (
        SELECT snapshot_no, snapshot_date, unnest(arg_min(clean, record_no))
        FROM numbered WHERE reason IS NULL GROUP BY town_id, snapshot_no, snapshot_date, id
    )
)
SELECT now.town_id, now.snapshot_date, now.id, before.id AS previous_id, now.name,
    other.name AS overwrites_name
FROM listed now
JOIN listed before ON before.town_id = now.town_id AND before.snapshot_no = now.snapshot_no - 1
    AND before.name = now.name AND before.lat = now.lat AND before.lon = now.lon
LEFT JOIN listed other ON other.town_id = now.town_id AND other.snapshot_no = before.snapshot_no
    AND other.id = now.id
WHERE now.lookalikes = 1 AND before.lookalikes = 1 AND now.id <> before.id
