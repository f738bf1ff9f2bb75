-- The checks on the tip dataset.
-- uses: dated_tips, duplicate_tip_groups
WITH judged AS (
    SELECT
        user_id,
        user_id IN (SELECT user_id FROM user_profiles) AS is_known,
        [
            user_id IS NULL, business_id IS NULL, day IS NULL, text IS NULL,
            try_cast(compliment_count AS INT) IS NULL
        ] AS fails
    FROM dated_tips
), figures AS (
    SELECT
        (SELECT count(*) FROM duplicate_tip_groups) AS duplicate_groups,
        count(*) AS total_rows,
        count(*) FILTER (NOT list_bool_or(fails)) AS valid_rows,
        count(*) FILTER (list_bool_and(fails)) AS bad_rows,
        total_rows - valid_rows AS invalid_rows,
        count(DISTINCT user_id) AS distinct_users,
        count(DISTINCT user_id) FILTER (is_known) AS known_users
    FROM judged
)
UNPIVOT figures ON COLUMNS(*) INTO NAME check_name VALUE value
