-- Per open business, the open ones within 500 metres that share a category.
WITH located AS (
    SELECT lower(business_id) AS business_id, latitude, longitude, lower(categories) AS categories
    FROM businesses
    WHERE business_id IS NOT NULL AND is_open = 1
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), offers AS (
    SELECT *, trim(unnest(string_split(categories, ',')), ' ') AS category FROM located
), rivals AS (
    SELECT a.business_id, b.business_id AS rival_id, 2 * 6371000 * asin(sqrt(least(
        1,
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS metres
    FROM offers AS a JOIN offers AS b USING (category)
    WHERE category NOT IN ('', 'none') AND a.business_id <> b.business_id AND metres <= 500
)
SELECT business_id, count(DISTINCT rival_id) AS competitors, min(metres) AS nearest_metres
FROM located LEFT JOIN rivals USING (business_id)
GROUP BY ALL
