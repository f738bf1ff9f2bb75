-- The type, number of values and first day of every field of every dataset.
-- uses: line_fields
SELECT
    dataset,
    field,
    CASE
        WHEN count(DISTINCT type) = 1 THEN min(type)
        WHEN bool_and(type IN ('long', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(type) AS filled_lines,
    min(received_at)::DATE AS first_seen
FROM line_fields
GROUP BY ALL
