-- The review report, built afresh from the reviews as they are after all updates.
-- uses: dated_reviews, newest_review_updates, visits
WITH updated AS (
    SELECT business_id, day, stars FROM newest_review_updates
    UNION ALL
    SELECT business_id, day, stars
    FROM dated_reviews AS r
    ANTI JOIN newest_review_updates AS u ON lower(u.review_id) = lower(r.review_id)
)
SELECT
    b.name AS BusinessName, b.stars AS OverallStars,
    v.day AS CheckinDate, week(v.day)::INT AS Week, year(v.day)::INT AS Year,
    r.stars AS ReviewStars, count(*) AS CntCheckIn
FROM businesses AS b
JOIN visits AS v ON v.business_id = lower(b.business_id)
JOIN updated AS r ON coalesce(lower(r.business_id), 'na') = v.business_id AND r.day = v.day
GROUP BY ALL
