-- Distinct tips per year and first reason for missing from the tip reports.
-- uses: prepared_tips, prepared_users, visits
SELECT year, outcome, count(*) AS tip_count
FROM (
    SELECT year(t.date)::INT AS year, CASE
        WHEN t.date IS NULL THEN 'no_day'
        WHEN NOT EXISTS (FROM businesses AS b WHERE lower(b.business_id) = lower(t.business_id))
            THEN 'unknown_business'
        WHEN NOT EXISTS (FROM visits WHERE business_id = lower(t.business_id) AND day = t.date)
            THEN 'no_checkin'
        WHEN NOT EXISTS (FROM prepared_users AS u WHERE lower(u.user_id) = lower(t.user_id))
            THEN 'unknown_user'
        ELSE 'reported'
    END AS outcome
    FROM prepared_tips AS t
)
GROUP BY ALL
