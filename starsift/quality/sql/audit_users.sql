-- The checks on the user dataset.
-- uses: dated_users
WITH judged AS (
    SELECT
        user_id,
        [user_id IS NULL, name IS NULL, signup_day IS NULL, average_stars IS NULL]
        || list_transform([
            review_count, useful, funny, cool, fans, compliment_hot, compliment_more,
            compliment_profile, compliment_cute, compliment_list, compliment_plain, compliment_cool,
            compliment_funny, compliment_writer, compliment_photos
        ], lambda counter: try_cast(counter AS INT) IS NULL) AS fails
    FROM dated_users
), repeated AS (
    SELECT *, count(*) AS copies FROM user_profiles GROUP BY ALL HAVING copies > 1
), figures AS (
    SELECT
        (SELECT count(*) FROM repeated) AS duplicate_groups,
        count(*) AS total_rows,
        count(*) FILTER (NOT list_bool_or(fails)) AS valid_rows,
        count(*) FILTER (list_bool_and(fails)) AS bad_rows,
        total_rows - valid_rows AS invalid_rows,
        count(*) FILTER (length(user_id) > 22) AS overlong_ids,
        count(user_id) AS filled_ids,
        count(DISTINCT user_id) AS distinct_ids
    FROM judged
)
UNPIVOT figures ON COLUMNS(*) INTO NAME check_name VALUE value
