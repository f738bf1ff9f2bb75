-- Reviews per year and status of their author in that year.
-- uses: dated_reviews
WITH elite_years AS (
    SELECT lower(user_id) AS user_id, trim(unnest(string_split(elite, ',')), ' ') AS item
    FROM user_profiles
), judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM user_profiles AS u WHERE lower(u.user_id) = lower(r.user_id))
            THEN 'unknown'
        WHEN EXISTS (
            FROM elite_years AS e WHERE e.user_id = lower(r.user_id) AND item = strftime(day, '%Y')
        ) THEN 'elite'
        ELSE 'regular'
    END AS author_status
    FROM dated_reviews AS r
    WHERE day IS NOT NULL
)
SELECT
    year(day)::INT AS year,
    author_status,
    count(*) AS review_count,
    avg(rating) AS mean_stars,
    avg(length(text)) AS mean_length
FROM judged
GROUP BY ALL
