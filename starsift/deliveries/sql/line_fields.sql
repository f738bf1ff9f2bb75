-- Every top-level field of every record, with its value as text and its type unless it is null.
-- uses: parsed_lines
SELECT line_id, dataset, received_at, member.key AS field, member.value ->> '$' AS value, CASE
    WHEN member.type = 'NULL' THEN NULL
    WHEN member.type = 'VARCHAR' THEN 'string'
    WHEN member.type = 'OBJECT' THEN 'struct'
    WHEN member.type LIKE '%BIGINT' AND try_cast(member.value AS BIGINT) IS NOT NULL THEN 'long'
    WHEN member.type IN ('BOOLEAN', 'ARRAY') THEN lower(member.type)
    ELSE 'double'
END AS type
FROM parsed_lines, LATERAL json_each(record) AS member
