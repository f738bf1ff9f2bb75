-- How many raw rows of each table go to each state, and how many of them go to another as well.
WITH places AS (
    SELECT DISTINCT lower(business_id) AS id, if(state = 'XMS', 'XX', state) AS state
    FROM businesses
    WHERE state IS NOT NULL
), posts AS (
    SELECT user_id, business_id FROM reviews UNION SELECT user_id, business_id FROM tips
), routes AS (
    SELECT *, count(*) OVER (PARTITION BY is_user, id) > 1 AS is_shared
    FROM (
        SELECT false AS is_user, id, state FROM places
        UNION
        SELECT true, lower(user_id), state FROM posts JOIN places ON id = lower(business_id)
    )
), raw AS (
    SELECT 'businesses' AS table_name, business_id AS id FROM businesses
    UNION ALL SELECT 'checkins', business_id FROM checkins
    UNION ALL SELECT 'reviews', business_id FROM reviews
    UNION ALL SELECT 'tips', business_id FROM tips
    UNION ALL SELECT 'user_profiles', user_id FROM user_profiles
)
SELECT state, table_name, count(*) AS rows_written, count(*) FILTER (is_shared) AS shared_rows
FROM raw
LEFT JOIN routes ON routes.id = lower(raw.id) AND is_user = (table_name = 'user_profiles')
GROUP BY ALL
