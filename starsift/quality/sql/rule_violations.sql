-- The values that break a stated rule, with their number of distinct rows.
-- uses: id_values
WITH listed AS (SELECT DISTINCT * FROM businesses), found AS (
    SELECT table_name, column_name, 'overlong_id' AS rule, id AS value
    FROM id_values WHERE length(id) > 22
    UNION ALL SELECT 'businesses', 'state', 'overlong_state', state
    FROM listed WHERE length(state) > 2
    UNION ALL SELECT 'businesses', 'is_open', 'is_open_domain', is_open::VARCHAR
    FROM listed WHERE is_open NOT IN (0, 1)
)
SELECT *, count(*) AS row_count FROM found GROUP BY ALL
