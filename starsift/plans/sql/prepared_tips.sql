-- The distinct tips, dated by day, with lower-cased ids and filled texts.
-- uses: dated_tips
SELECT
    coalesce(lower(user_id), 'NA') AS user_id,
    coalesce(lower(business_id), 'NA') AS business_id,
    day AS date,
    coalesce(nullif(text, 'None'), 'NA') AS text,
    compliment_count
FROM dated_tips
