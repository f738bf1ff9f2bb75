-- Every id in every distinct raw row, null ones too, with the row's number of copies.
WITH counted_reviews AS (SELECT *, count(*) AS copies FROM reviews GROUP BY ALL),
counted_tips AS (SELECT *, count(*) AS copies FROM tips GROUP BY ALL)
SELECT 'businesses' AS table_name, 'business_id' AS column_name, business_id AS id, copies
FROM (SELECT *, count(*) AS copies FROM businesses GROUP BY ALL)
UNION ALL SELECT 'checkins', 'business_id', business_id, copies
FROM (SELECT *, count(*) AS copies FROM checkins GROUP BY ALL)
UNION ALL SELECT 'user_profiles', 'user_id', user_id, copies
FROM (SELECT *, count(*) AS copies FROM user_profiles GROUP BY ALL)
UNION ALL SELECT 'reviews', 'review_id', review_id, copies FROM counted_reviews
UNION ALL SELECT 'reviews', 'user_id', user_id, copies FROM counted_reviews
UNION ALL SELECT 'reviews', 'business_id', business_id, copies FROM counted_reviews
UNION ALL SELECT 'tips', 'user_id', user_id, copies FROM counted_tips
UNION ALL SELECT 'tips', 'business_id', business_id, copies FROM counted_tips
