-- Pairs of a visit and a same-day review, counted per day and review stars.
-- uses: prepared_businesses, prepared_checkins, prepared_reviews
SELECT
    b.name AS BusinessName, b.stars AS OverallStars,
    v.date AS CheckinDate, week(v.date)::INT AS Week, year(v.date)::INT AS Year,
    r.stars AS ReviewStars, count(*) AS CntCheckIn
FROM prepared_businesses AS b
JOIN prepared_checkins AS v USING (business_id)
JOIN prepared_reviews AS r ON lower(r.business_id) = b.business_id AND r.date = v.date
GROUP BY ALL
