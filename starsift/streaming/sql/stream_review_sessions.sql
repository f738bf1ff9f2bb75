-- Each user's runs of reviews with no gap of more than half an hour.
-- uses: dated_reviews
WITH gaps AS (
    SELECT
        lower(user_id) AS user_id,
        time,
        time - lag(time) OVER (PARTITION BY lower(user_id) ORDER BY time) AS gap
    FROM dated_reviews
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER (PARTITION BY user_id ORDER BY time)
            AS session
    FROM gaps
)
SELECT user_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS review_count
FROM numbered
GROUP BY user_id, session
