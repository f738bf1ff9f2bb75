-- The distinct tips with lower-cased ids and filled texts.
SELECT
    coalesce(lower(user_id), 'NA') AS user_id,
    coalesce(lower(business_id), 'NA') AS business_id,
    coalesce(nullif(date, 'None'), 'NA') AS date,
    coalesce(nullif(text, 'None'), 'NA') AS text,
    compliment_count
FROM (SELECT DISTINCT * FROM tips)
