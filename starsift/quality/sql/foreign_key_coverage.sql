-- How many keys of each link between the datasets exist in the parent table.
-- uses: id_values
WITH parents AS (
    SELECT column_name, id FROM id_values WHERE table_name IN ('businesses', 'user_profiles')
), children AS (
    SELECT
        *,
        EXISTS (FROM parents AS p WHERE p.column_name = c.column_name AND p.id = c.id) AS exact,
        EXISTS (FROM parents AS p WHERE p.column_name = c.column_name AND lower(p.id) = lower(c.id))
            AS found
    FROM id_values AS c
), links (table_name, column_name) AS (
    VALUES
        ('checkins', 'business_id'), ('reviews', 'business_id'), ('tips', 'business_id'),
        ('reviews', 'user_id'), ('tips', 'user_id')
)
SELECT
    table_name AS child_table,
    column_name AS key_column,
    count(DISTINCT id) AS distinct_keys,
    count(DISTINCT id) FILTER (exact) AS found_exact,
    count(DISTINCT id) FILTER (found) AS found_ignoring_case,
    coalesce(sum(copies) FILTER (id IS NOT NULL AND NOT found), 0)::BIGINT AS orphan_rows,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_rows
FROM links LEFT JOIN children USING (table_name, column_name)
GROUP BY ALL
