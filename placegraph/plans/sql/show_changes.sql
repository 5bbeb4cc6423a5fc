-- uses: checked_shows
WITH listed AS (
    SELECT town_id, snapshot_date, id, to_json(arg_min(clean, record_no)) AS doc
    FROM checked_shows WHERE reason IS NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY town_id ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT town_id, snapshot_date FROM bronze_shows)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT town_id, steps.snapshot_date, id, previous_date,
        any_value(doc) FILTER (listed.snapshot_date = previous_date) AS before,
        any_value(doc) FILTER (listed.snapshot_date = steps.snapshot_date) AS after
    FROM steps JOIN listed USING (town_id) GROUP BY ALL
)
SELECT town_id, snapshot_date, id, previous_date,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    coalesce(list_sort([
        name FOR name IN json_keys(after)
        IF json_extract(before, name)::VARCHAR <> json_extract(after, name)::VARCHAR
    ]), []) AS changed_columns
FROM compared WHERE before::VARCHAR IS DISTINCT FROM after::VARCHAR
