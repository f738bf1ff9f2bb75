-- The newest update of each business, and the distinct rows of businesses without one.
WITH winners AS (
    SELECT DISTINCT ON (lower(business_id)) *
    FROM business_updates
    WHERE business_id IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC
), untouched AS (
    SELECT DISTINCT *
    FROM businesses AS b ANTI JOIN winners AS w ON lower(w.business_id) = lower(b.business_id)
)
SELECT
    lower(business_id) AS business_id,
    name, address, city, state, stars, review_count, is_open, categories, update_id
FROM (FROM winners UNION ALL BY NAME FROM untouched)
