-- The checks on the review dataset.
-- uses: quarantine_invalid_reviews, overlong_id_reviews
WITH figures AS (
    SELECT
        count(*) FILTER (copies > 1) AS duplicate_groups,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM quarantine_invalid_reviews) AS valid_rows,
        (SELECT count(*) FROM quarantine_invalid_reviews WHERE is_bad) AS bad_rows,
        (SELECT count(*) FROM quarantine_invalid_reviews) AS invalid_rows,
        (SELECT count(*) FROM overlong_id_reviews) AS overlong_ids,
        count(review_id) AS filled_ids,
        count(DISTINCT review_id) AS distinct_ids,
        count(DISTINCT business_id) AS distinct_businesses,
        count(DISTINCT user_id) AS distinct_users
    FROM (SELECT *, count(*) AS copies FROM reviews GROUP BY ALL)
)
UNPIVOT figures ON COLUMNS(*) INTO NAME check_name VALUE value
