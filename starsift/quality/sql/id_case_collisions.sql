-- The lower-cased business and user ids that have several raw spellings.
-- uses: id_values
SELECT
    replace(column_name, '_id', '') AS entity,
    lower(id_values.id) AS id,
    count(DISTINCT id_values.id) AS spellings,
    count(DISTINCT id_values.id) FILTER (table_name IN ('businesses', 'user_profiles'))
        AS listed_spellings,
    listed_spellings > 1 AS merges_entities
FROM id_values
WHERE column_name <> 'review_id'
GROUP BY 1, 2
HAVING spellings > 1
