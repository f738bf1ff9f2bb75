-- The cleaned reviews, described per month.
-- uses: cleaned_reviews
SELECT
    coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
    count(*) AS review_count,
    count(DISTINCT business_id) AS business_count,
    min(date) AS first_day,
    max(date) AS last_day
FROM cleaned_reviews
GROUP BY ALL
