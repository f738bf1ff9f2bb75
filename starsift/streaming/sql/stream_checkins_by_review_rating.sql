-- In the end, the stream keeps what the batch report says.
-- uses: checkins_by_review_rating
SELECT * FROM checkins_by_review_rating
