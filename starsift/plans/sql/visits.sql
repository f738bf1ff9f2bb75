-- Every item of the distinct check-in lists, with its day and, where it has one, its time.
SELECT
    lower(business_id) AS business_id,
    try_cast(regexp_extract(item, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
    try_cast(regexp_extract(item, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
        AS time
FROM (
    SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item
    FROM (SELECT DISTINCT * FROM checkins)
)
