-- Stated and found ratings per user.
-- uses: dated_reviews, dated_users
WITH stated AS (
    SELECT DISTINCT
        lower(user_id) AS user_id, average_stars AS stated_stars, review_count AS stated_reviews,
        signup_day
    FROM dated_users
    WHERE user_id IS NOT NULL
)
SELECT
    stated.*,
    count(r.user_id) AS found_reviews,
    avg(rating) AS found_stars,
    count(*) FILTER (r.day < signup_day) AS reviews_before_signup
FROM stated LEFT JOIN dated_reviews AS r ON lower(r.user_id) = stated.user_id
GROUP BY ALL
