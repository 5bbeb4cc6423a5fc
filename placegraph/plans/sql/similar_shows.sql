-- uses: checked_shows
WITH texts AS (
    SELECT id, town_id, concat_ws(' ', title, description) AS text
    FROM checked_shows WHERE is_newest AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
), weights AS (
    SELECT id, town_id, word,
        count(*) * ln((SELECT count(*) FROM texts) / count(*) OVER (PARTITION BY word)) AS weight
    FROM (SELECT *, lower(unnest(regexp_extract_all(text, '\pL+'))) AS word FROM texts)
    GROUP BY id, town_id, word
), units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit
    FROM weights WHERE weight > 0
)
SELECT a.id AS show_id,
    row_number() OVER (
        PARTITION BY a.id ORDER BY round(sum(a.unit * b.unit), 9) DESC, b.id
    )::INTEGER AS rank,
    b.id AS similar_id, sum(a.unit * b.unit) AS similarity
FROM units a JOIN units b USING (town_id, word)
WHERE a.id <> b.id GROUP BY a.id, b.id QUALIFY rank <= 3
