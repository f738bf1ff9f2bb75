-- The distinct raw reviews, each with its day and, where it has one, its time.
SELECT DISTINCT
    *,
    try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS day,
    try_cast(
        regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP
    ) AS time,
    CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS rating
FROM reviews
