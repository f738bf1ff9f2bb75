-- The ids of every place that is listed under more than one.
WITH places AS (
    SELECT DISTINCT
        regexp_replace(lower(name), '[^\pL0-9]', '', 'g') AS name_key,
        regexp_replace(lower(address), '[^\pL0-9]', '', 'g') AS address_key,
        postal_code,
        lower(business_id) AS business_id
    FROM businesses
    WHERE business_id IS NOT NULL AND 'None' NOT IN (name, address, postal_code)
)
SELECT *, count(*) OVER place AS listings, min(business_id) OVER place AS kept_id
FROM places
WHERE '' NOT IN (name_key, address_key, postal_code)
WINDOW place AS (PARTITION BY name_key, address_key, postal_code)
QUALIFY listings > 1
