-- Visits per business and ISO week.
-- uses: visits
SELECT business_id, isoyear(day)::INT AS year, week(day)::INT AS week, count(*) AS checkin_count
FROM visits
WHERE business_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
