-- The distinct tips with filled texts; only the business id is lower-cased.
SELECT
    coalesce(nullif(user_id, 'None'), 'NA') AS user_id,
    coalesce(lower(business_id), 'NA') AS business_id,
    coalesce(nullif(date, 'None'), 'NA') AS date,
    coalesce(nullif(text, 'None'), 'NA') AS text,
    compliment_count
FROM (SELECT DISTINCT * FROM tips)
