-- The whole activity of every listed business.
-- uses: dated_events
WITH listed AS (
    SELECT lower(business_id) AS business_id, min(name) AS name
    FROM businesses
    WHERE business_id IS NOT NULL
    GROUP BY 1
)
SELECT
    business_id,
    name,
    count(*) FILTER (kind = 'checkin') AS checkin_count,
    count(*) FILTER (kind = 'tip') AS tip_count,
    count(*) FILTER (kind = 'review') AS review_count,
    count(DISTINCT user_id) AS author_count,
    avg(rating) AS mean_stars,
    min(day) AS first_day,
    max(day) AS last_day
FROM listed LEFT JOIN dated_events USING (business_id)
GROUP BY ALL
