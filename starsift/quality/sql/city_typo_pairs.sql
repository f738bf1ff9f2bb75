-- The cities of one state that one insertion, deletion or replacement turns into each other.
-- uses: prepared_businesses
WITH cities AS (
    SELECT state, lower(city) AS city, count(DISTINCT business_id) AS businesses
    FROM prepared_businesses
    WHERE business_id IS NOT NULL AND city <> ''
    GROUP BY ALL
), shortened AS (
    SELECT
        *,
        list_transform(range(length(city)), lambda i: left(city, i) || substr(city, i + 2)) AS less
    FROM cities
)
SELECT
    state, a.city AS city_a, b.city AS city_b,
    a.businesses AS businesses_a, b.businesses AS businesses_b
FROM shortened AS a JOIN shortened AS b USING (state)
WHERE a.city < b.city AND (
    a.city IN b.less OR b.city IN a.less
    OR list_bool_or(list_transform(list_zip(a.less, b.less), lambda pair: pair[1] = pair[2]))
)
