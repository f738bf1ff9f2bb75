-- Nulls, placeholders and empty texts per column. No number or struct reads as 'None' or as empty.
WITH columns_as_lists AS (
    SELECT 'businesses' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM businesses) ON *)
    UNION ALL SELECT 'checkins', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM checkins) ON *)
    UNION ALL SELECT 'reviews', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM reviews) ON *)
    UNION ALL SELECT 'user_profiles', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM user_profiles) ON *)
    UNION ALL SELECT 'tips', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM tips) ON *)
)
SELECT
    table_name,
    name AS column_name,
    len(value) AS total_rows,
    len(list_filter(value, lambda text: text IS NULL)) AS null_count,
    len(list_filter(value, lambda text: text = 'None')) AS none_count,
    len(list_filter(value, lambda text: text = '')) AS empty_count
FROM columns_as_lists
