-- Monthly, trailing and running mean stars per business.
-- uses: dated_events
SELECT DISTINCT
    business_id,
    month,
    count(*) OVER (PARTITION BY business_id, month) AS rating_count,
    avg(rating) OVER (PARTITION BY business_id, month) AS month_stars,
    avg(rating) OVER (by_month RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_stars,
    avg(rating) OVER by_month AS running_stars
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM dated_events WHERE rating IS NOT NULL)
WINDOW by_month AS (PARTITION BY business_id ORDER BY month)
