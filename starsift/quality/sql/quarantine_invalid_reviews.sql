-- The distinct reviews in which some value fails its type check.
-- uses: dated_reviews
WITH judged AS (
    SELECT *, list_filter([
        if(review_id IS NULL, 'review_id', NULL),
        if(user_id IS NULL, 'user_id', NULL),
        if(business_id IS NULL, 'business_id', NULL),
        if(try_cast(trunc(stars) AS INT) IS NULL, 'stars', NULL),
        if(day IS NULL, 'date', NULL),
        if(text IS NULL, 'text', NULL),
        if(try_cast(useful AS INT) IS NULL, 'useful', NULL),
        if(try_cast(funny AS INT) IS NULL, 'funny', NULL),
        if(try_cast(cool AS INT) IS NULL, 'cool', NULL)
    ], lambda name: name IS NOT NULL) AS failed
    FROM dated_reviews
)
SELECT
    review_id, user_id, business_id, date,
    array_to_string(failed, ',') AS failed_columns, len(failed) = 9 AS is_bad
FROM judged
WHERE len(failed) > 0
