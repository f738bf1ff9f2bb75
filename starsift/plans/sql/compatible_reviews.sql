-- The distinct reviews, dated by day and otherwise unchanged.
-- uses: dated_reviews
SELECT * EXCLUDE (day, time, rating) REPLACE (day AS date) FROM dated_reviews
