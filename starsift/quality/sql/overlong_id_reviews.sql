-- The distinct reviews with an id of more than 22 characters.
SELECT DISTINCT *
FROM reviews
WHERE greatest(length(review_id), length(user_id), length(business_id)) > 22
