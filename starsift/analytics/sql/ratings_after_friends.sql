-- Each user's first rating of a business, beside the earlier ones of friends and of all others.
-- uses: dated_reviews, friend_links
WITH firsts AS (
    SELECT *
    FROM (
        SELECT
            lower(user_id) AS user_id,
            lower(business_id) AS business_id,
            day AS first_day,
            avg(rating) AS first_stars
        FROM dated_reviews
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL
            AND day IS NOT NULL AND rating IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY first_day = min(first_day) OVER (PARTITION BY user_id, business_id)
)
SELECT
    own.*,
    count(link.friend_id) AS earlier_friends,
    avg(earlier.first_stars) FILTER (link.friend_id IS NOT NULL) AS friends_stars,
    avg(earlier.first_stars) FILTER (link.friend_id IS NULL) AS others_stars
FROM firsts AS own
LEFT JOIN firsts AS earlier
    ON earlier.business_id = own.business_id AND earlier.first_day < own.first_day
LEFT JOIN friend_links AS link ON link.user_id = own.user_id AND link.friend_id = earlier.user_id
GROUP BY ALL
