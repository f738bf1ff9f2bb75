-- Every raw business row after normalising; equal raw rows are numbered in copy_number.
-- uses: normalize_city_names
SELECT b.* REPLACE (
    lower(business_id) AS business_id,
    names.city AS city,
    if(state = 'XMS', 'XX', state) AS state,
    coalesce(round(try_cast(latitude::VARCHAR AS DECIMAL(30, 20)), 2)::DOUBLE, latitude)
        AS latitude,
    coalesce(round(try_cast(longitude::VARCHAR AS DECIMAL(30, 20)), 2)::DOUBLE, longitude)
        AS longitude,
    coalesce(categories, 'unknownCategory') AS categories
)
FROM (SELECT *, row_number() OVER (PARTITION BY businesses) AS copy_number FROM businesses) AS b
LEFT JOIN normalize_city_names AS names ON b.city = names.raw_city
