-- The distinct reviews, dated by day and with lower-cased ids.
-- uses: compatible_reviews
SELECT * REPLACE (
    lower(review_id) AS review_id, lower(user_id) AS user_id, lower(business_id) AS business_id
)
FROM compatible_reviews
