-- Businesses and visits per pair of rounded coordinates.
-- uses: visits
WITH members AS (
    SELECT DISTINCT
        round(latitude::VARCHAR::DECIMAL(30, 20), 2)::DOUBLE AS latitude,
        round(longitude::VARCHAR::DECIMAL(30, 20), 2)::DOUBLE AS longitude,
        lower(business_id) AS business_id
    FROM businesses
    WHERE business_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT
    latitude, longitude, count(DISTINCT business_id) AS business_count, count(day) AS checkin_count
FROM members LEFT JOIN visits USING (business_id)
GROUP BY ALL
