-- Activity per business and day.
-- uses: dated_events
SELECT
    business_id,
    day,
    count(*) FILTER (kind = 'checkin') AS checkin_count,
    count(*) FILTER (kind = 'tip') AS tip_count,
    count(*) FILTER (kind = 'review') AS review_count,
    avg(rating) AS mean_stars
FROM dated_events
GROUP BY ALL
