-- The day of the first item of each distinct check-in list.
SELECT business_id, try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS date
FROM (SELECT DISTINCT * FROM checkins)
