-- Each branch's rating beside that of the other branches of its chain.
-- uses: dated_reviews
WITH listed AS (
    SELECT DISTINCT name, lower(business_id) AS business_id
    FROM businesses
    WHERE business_id IS NOT NULL AND name NOT IN ('', 'None')
), rated AS (
    SELECT listed.*, count(rating) AS rating_count, sum(rating) AS star_sum
    FROM listed LEFT JOIN dated_reviews AS r ON lower(r.business_id) = listed.business_id
    GROUP BY ALL
)
SELECT
    name,
    business_id,
    count(*) OVER (PARTITION BY name) AS branches,
    rating_count,
    star_sum / rating_count AS branch_stars,
    sum(star_sum) OVER rest / sum(rating_count) OVER rest AS others_stars
FROM rated
WINDOW rest AS (
    PARTITION BY name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY branches > 1
