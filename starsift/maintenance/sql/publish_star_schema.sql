-- The facts of the warehouse per kind, state and year, with their known and unknown members.
-- uses: visits, dated_reviews, dated_tips
WITH places AS (
    SELECT lower(business_id) AS id, if(state = 'XMS', 'XX', state) AS state
    FROM businesses AS raw
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY review_count DESC NULLS LAST, raw.state NULLS LAST
    ) = 1
), people AS (
    SELECT DISTINCT lower(user_id) AS id FROM user_profiles
), facts AS (
    SELECT 'checkin' AS fact, business_id, NULL AS user_id, day FROM visits
    UNION ALL
    SELECT 'review', lower(business_id), lower(user_id), day FROM dated_reviews
    UNION ALL
    SELECT 'tip', lower(business_id), lower(user_id), day FROM dated_tips
)
SELECT
    fact,
    state,
    year(day)::INTEGER AS year,
    count(*) AS fact_rows,
    count(DISTINCT places.id) AS business_count,
    count(DISTINCT people.id) AS user_count,
    count(*) FILTER (places.id IS NULL) AS unknown_business_rows,
    count(*) FILTER (people.id IS NULL AND fact != 'checkin') AS unknown_user_rows
FROM facts
LEFT JOIN places ON places.id = business_id
LEFT JOIN people ON people.id = user_id
GROUP BY ALL
