-- The filled members of the attributes and hours of every business record.
-- uses: line_fields
WITH sections AS (
    SELECT line_id, field AS section, CASE WHEN type = 'struct' THEN value::JSON END AS members
    FROM line_fields
    WHERE dataset = 'business' AND field IN ('attributes', 'hours')
), ids AS (
    SELECT line_id, lower(value) AS business_id
    FROM line_fields
    WHERE field = 'business_id' AND type = 'string'
)
SELECT line_id, business_id, section, member.key AS field, member.value ->> '$' AS value
FROM sections LEFT JOIN ids USING (line_id), LATERAL json_each(members) AS member
WHERE member.type <> 'NULL'
