-- The normalised business rows, flattened and with their texts filled.
-- uses: normalized_businesses
SELECT
    coalesce(nullif(COLUMNS(* EXCLUDE (
        is_open, latitude, longitude, name, postal_code, review_count, stars, state, copy_number
    )), 'None'), 'NA'),
    is_open,
    latitude,
    longitude,
    coalesce(nullif(COLUMNS(['name', 'postal_code']), 'None'), 'NA'),
    review_count,
    stars,
    coalesce(nullif(state, 'None'), 'NA') AS state,
    copy_number
FROM (
    SELECT
        address, attributes.*, business_id, categories, city, hours.*, is_open, latitude, longitude,
        name, postal_code, review_count, stars, state, copy_number
    FROM normalized_businesses
)
