-- The five most visited open businesses per state and city.
-- uses: prepared_businesses, visits
WITH entrants AS (
    SELECT DISTINCT state, city, business_id
    FROM prepared_businesses
    WHERE is_open = 1 AND state IS NOT NULL AND city <> ''
)
SELECT
    state,
    city,
    row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, business_id)::INT
        AS position,
    business_id,
    count(*) AS checkin_count
FROM entrants JOIN visits USING (business_id)
WHERE day IS NOT NULL
GROUP BY state, city, business_id
QUALIFY position <= 5
