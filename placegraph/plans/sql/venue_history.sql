-- uses: checked_venues
WITH dated AS (
    SELECT id, snapshot_date, arg_min(
        struct_pack(name := clean.name, address, lat, lon, pmr_accessible,
            capacity := clean.capacity),
        record_no
    ) AS details
    FROM checked_venues WHERE reason IS NULL GROUP BY ALL
)
SELECT id, (row_number() OVER timeline)::INTEGER AS version, snapshot_date AS valid_from,
    lead(snapshot_date) OVER timeline AS valid_to, details.*
FROM (
    FROM dated
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY snapshot_date)
)
WINDOW timeline AS (PARTITION BY id ORDER BY snapshot_date)
