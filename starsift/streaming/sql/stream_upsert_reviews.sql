-- The newest version of each updated review, cleaned.
-- uses: newest_review_updates
SELECT
    lower(review_id) AS review_id, lower(user_id) AS user_id, lower(business_id) AS business_id,
    stars, day AS date, text, useful, funny, cool, update_id
FROM newest_review_updates
