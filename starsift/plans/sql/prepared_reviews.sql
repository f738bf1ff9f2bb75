-- The cleaned reviews with their missing texts filled.
-- uses: cleaned_reviews
SELECT * REPLACE (
    coalesce(review_id, 'NA') AS review_id,
    coalesce(user_id, 'NA') AS user_id,
    coalesce(business_id, 'NA') AS business_id,
    coalesce(nullif(text, 'None'), 'NA') AS text
)
FROM cleaned_reviews
