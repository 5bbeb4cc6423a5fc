-- uses: checked_shows
-- Each date's clean shows, all towns together.
SELECT snapshot_date, id, clean, seats FROM checked_shows WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY record_no) = 1
