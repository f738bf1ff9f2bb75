-- Visits, tips and reviews that have a business and a day.
-- uses: visits, dated_tips, dated_reviews
SELECT *
FROM (
    SELECT 'checkin' AS kind, business_id, day, NULL AS user_id, NULL AS rating FROM visits
    UNION ALL SELECT 'tip', lower(business_id), day, lower(user_id), NULL FROM dated_tips
    UNION ALL SELECT 'review', lower(business_id), day, lower(user_id), rating FROM dated_reviews
)
WHERE business_id IS NOT NULL AND day IS NOT NULL
