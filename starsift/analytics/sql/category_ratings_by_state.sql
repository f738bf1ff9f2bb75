-- Businesses, reviews and mean stars per state and category.
-- uses: cleaned_businesses, dated_reviews
WITH members AS (
    SELECT DISTINCT state, trim(unnest(string_split(categories, ',')), ' ') AS category, business_id
    FROM cleaned_businesses
    WHERE business_id <> 'NA'
)
SELECT
    state,
    category,
    count(DISTINCT members.business_id) AS business_count,
    count(r.business_id) AS review_count,
    avg(rating) AS mean_stars
FROM members LEFT JOIN dated_reviews AS r ON lower(r.business_id) = members.business_id
WHERE category <> ''
GROUP BY ALL
