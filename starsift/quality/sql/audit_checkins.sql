-- The checks on the check-in dataset.
-- uses: visits
WITH on_rows AS (
    SELECT
        count(*) FILTER (copies > 1) AS duplicate_groups,
        count(*) AS total_rows,
        count(*) FILTER (length(business_id) > 22) AS overlong_ids,
        count(DISTINCT business_id) AS distinct_businesses
    FROM (SELECT *, count(*) AS copies FROM checkins GROUP BY ALL)
), on_visits AS (
    SELECT
        count(*) AS total_visits,
        count(*) FILTER (business_id IS NOT NULL AND day IS NOT NULL) AS valid_visits,
        count(*) FILTER (business_id IS NULL AND day IS NULL) AS bad_visits,
        total_visits - valid_visits AS invalid_visits
    FROM visits
)
UNPIVOT (FROM on_rows POSITIONAL JOIN on_visits) ON COLUMNS(*) INTO NAME check_name VALUE value
