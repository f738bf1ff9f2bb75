-- The checks on the business dataset.
WITH judged AS (
    SELECT *, [
        business_id IS NULL, name IS NULL, address IS NULL, city IS NULL, state IS NULL,
        postal_code IS NULL, latitude IS NULL, longitude IS NULL, stars IS NULL,
        try_cast(review_count AS INT) IS NULL, try_cast(is_open AS INT) IS NULL
    ] AS fails
    FROM businesses
), on_raw_rows AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (NOT list_bool_or(fails)) AS valid_rows,
        count(*) FILTER (list_bool_and(fails)) AS bad_rows,
        total_rows - valid_rows AS invalid_rows,
        (invalid_rows = 0)::BIGINT AS types_conform
    FROM judged
), nulls AS (
    SELECT count(*) - count(COLUMNS(*)) AS "null_\0" FROM businesses
), on_distinct_rows AS (
    SELECT
        count(*) FILTER (is_open NOT IN (0, 1)) AS is_open_violations,
        count(*) FILTER (length(business_id) > 22) AS overlong_ids,
        count(*) FILTER (length(state) > 2) AS overlong_states,
        count(business_id) AS filled_ids,
        count(DISTINCT business_id) AS distinct_ids
    FROM (SELECT DISTINCT * FROM businesses)
)
UNPIVOT (FROM on_raw_rows POSITIONAL JOIN nulls POSITIONAL JOIN on_distinct_rows)
ON COLUMNS(*) INTO NAME check_name VALUE value
