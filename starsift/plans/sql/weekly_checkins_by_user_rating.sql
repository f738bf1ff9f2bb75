-- The daily tip report summed per ISO week.
-- uses: checkins_by_user_rating
SELECT
    BusinessName, OverallStars, isoyear(CheckinDate)::INT AS Year, Week, AverageStarGivenByUser,
    sum(CntCheckIn)::BIGINT AS CntCheckIn
FROM checkins_by_user_rating
GROUP BY ALL
