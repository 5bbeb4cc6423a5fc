-- Every date text in Bronze that can be read, with its value.
SELECT text, try_cast(text AS DATE) AS day
FROM (SELECT DISTINCT unnest([date_start, date_end]) AS text FROM bronze_shows)
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
