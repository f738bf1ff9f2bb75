-- The daily review report summed per ISO week.
-- uses: checkins_by_review_rating
SELECT
    BusinessName, OverallStars, isoyear(CheckinDate)::INT AS Year, Week, ReviewStars,
    sum(CntCheckIn)::BIGINT AS CntCheckIn
FROM checkins_by_review_rating
GROUP BY ALL
