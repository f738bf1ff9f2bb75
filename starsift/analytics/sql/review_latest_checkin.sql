-- Per timed review, the distance to the latest visit and the visits of the past week.
-- uses: dated_reviews, visits
WITH timed AS (
    SELECT *, row_number() OVER () AS number
    FROM dated_reviews
    WHERE business_id IS NOT NULL AND time IS NOT NULL
)
SELECT
    lower(r.review_id) AS review_id,
    lower(r.business_id) AS business_id,
    r.time AS reviewed_at,
    date_diff('second', max(v.time), r.time) AS seconds_since_checkin,
    count(*) FILTER (v.time >= r.time - INTERVAL 604800 SECONDS) AS week_checkins
FROM timed AS r LEFT JOIN visits AS v ON v.business_id = lower(r.business_id) AND v.time <= r.time
GROUP BY r.number, r.review_id, r.business_id, r.time
