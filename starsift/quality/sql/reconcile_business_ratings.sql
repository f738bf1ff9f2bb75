-- Stated and found ratings per business.
-- uses: dated_reviews
WITH stated AS (
    SELECT DISTINCT
        lower(business_id) AS business_id, stars AS stated_stars, review_count AS stated_reviews
    FROM businesses
    WHERE business_id IS NOT NULL
)
SELECT
    stated.*,
    count(r.business_id) AS found_reviews,
    avg(rating) AS found_stars,
    if(isnan(stated_stars), NULL, abs(stated_stars - found_stars) > 0.5) AS stars_disagree
FROM stated LEFT JOIN dated_reviews AS r ON lower(r.business_id) = stated.business_id
GROUP BY 1, 2, 3
