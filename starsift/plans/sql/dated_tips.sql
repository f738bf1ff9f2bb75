-- The distinct raw tips, each with its day.
SELECT DISTINCT *, try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS day
FROM tips
