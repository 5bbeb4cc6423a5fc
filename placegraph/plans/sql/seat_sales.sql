-- uses: dated_shows
SELECT id, count(*) AS readings,
    arg_min(seats, snapshot_date) AS first_seats, arg_max(seats, snapshot_date) AS last_seats,
    coalesce(sum(before - seats) FILTER (seats < before), 0)::BIGINT AS sold,
    coalesce(sum(seats - before) FILTER (seats > before), 0)::BIGINT AS released,
    min(snapshot_date) FILTER (seats = 0) AS sold_out_on
FROM (
    SELECT *, lag(seats) OVER (PARTITION BY id ORDER BY snapshot_date) AS before
    FROM dated_shows WHERE seats >= 0
)
GROUP BY id
