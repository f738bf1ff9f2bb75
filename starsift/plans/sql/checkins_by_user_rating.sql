-- Pairs of a visit and a same-day tip, counted per day and author's average rating.
-- uses: checkin_tip_detail
SELECT
    name AS BusinessName, stars AS OverallStars,
    checkinDate AS CheckinDate, week(checkinDate)::INT AS Week, year(checkinDate)::INT AS Year,
    average_stars AS AverageStarGivenByUser, count(*) AS CntCheckIn
FROM checkin_tip_detail
GROUP BY ALL
