-- Unreadable lines and bad ids per dataset and day of receipt.
-- uses: parsed_lines, line_fields
WITH ids AS (
    SELECT line_id, value, type
    FROM line_fields
    WHERE field = if(dataset IN ('review', 'user'), dataset, 'business') || '_id'
)
SELECT
    dataset,
    received_at::DATE AS received_day,
    count(*) AS total_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (record IS NULL AND NOT is_blank) AS malformed_lines,
    count(record) FILTER (type IS NULL) AS missing_ids,
    count(*) FILTER (type = 'string' AND length(value) > 22) AS overlong_ids
FROM parsed_lines LEFT JOIN ids USING (line_id)
GROUP BY ALL
