-- The versions of each business's name, stars and open flag.
WITH states AS (
    SELECT DISTINCT ON (lower(business_id), changed_at)
        lower(business_id) AS business_id, changed_at, name, stars, is_open
    FROM business_updates
    WHERE business_id IS NOT NULL
    ORDER BY update_id DESC
), starts AS (
    SELECT *
    FROM states
    QUALIFY struct_pack(name, stars, is_open) IS DISTINCT FROM
        lag(struct_pack(name, stars, is_open)) OVER (PARTITION BY business_id ORDER BY changed_at)
)
SELECT
    business_id,
    (row_number() OVER in_order)::INT AS version,
    name,
    stars,
    is_open,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY business_id ORDER BY changed_at)
