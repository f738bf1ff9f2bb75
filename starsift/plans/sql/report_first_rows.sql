-- The first five rows of the sorted review report.
-- uses: checkins_by_review_rating
SELECT
    row_number() OVER (
        ORDER BY
            BusinessName NULLS FIRST, CheckinDate, OverallStars NULLS FIRST, ReviewStars NULLS FIRST
    )::INT AS position,
    *
FROM checkins_by_review_rating
QUALIFY position <= 5
