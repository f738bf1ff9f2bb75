-- Active users per sign-up year and calendar year.
-- uses: dated_users, dated_reviews, dated_tips
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_users
    FROM (
        SELECT lower(user_id) AS user_id, year(min(signup_day))::INT AS cohort_year
        FROM dated_users
        WHERE user_id IS NOT NULL AND signup_day IS NOT NULL
        GROUP BY 1
    )
), posts AS (
    SELECT lower(user_id) AS user_id, day FROM dated_reviews
    UNION ALL SELECT lower(user_id), day FROM dated_tips
)
SELECT
    cohort_year,
    year(day)::INT AS activity_year,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    active_users / cohort_users AS active_share
FROM members JOIN posts USING (user_id)
WHERE day IS NOT NULL
GROUP BY cohort_year, activity_year, cohort_users
