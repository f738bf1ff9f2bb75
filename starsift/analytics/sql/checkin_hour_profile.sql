-- Timed visits per business, weekday and hour.
-- uses: visits
SELECT *, checkin_count / sum(checkin_count) OVER (PARTITION BY business_id) AS share
FROM (
    SELECT
        business_id, isodow(time)::INT AS weekday, hour(time)::INT AS hour,
        count(*) AS checkin_count
    FROM visits
    WHERE business_id IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
)
