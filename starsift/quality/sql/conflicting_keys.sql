-- The keys held by differing rows. Each row is spread into one JSON value per column.
WITH keyed AS (
    SELECT 'businesses' AS table_name, business_id AS id, to_json(b) AS record FROM businesses AS b
    UNION ALL SELECT 'reviews', review_id, to_json(r) FROM reviews AS r
    UNION ALL SELECT 'user_profiles', user_id, to_json(u) FROM user_profiles AS u
), cells AS (
    SELECT *, unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS place
    FROM keyed
    WHERE id IS NOT NULL
    QUALIFY count(DISTINCT record) OVER (PARTITION BY table_name, id) > 1
), differing AS (
    SELECT table_name, id, name, place, count(DISTINCT record) AS versions, count(*) AS raw_rows
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT record -> name) > 1
)
SELECT
    table_name, id, versions, raw_rows, string_agg(name, ',' ORDER BY place) AS differing_columns
FROM differing
GROUP BY ALL
