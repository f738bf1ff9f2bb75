-- The non-blank review lines under the declared schema.
-- uses: parsed_lines, line_fields
SELECT
    line_id,
    CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN bool_or(field = 'stars' AND type NOT IN ('long', 'double')) THEN 'mistyped'
        WHEN bool_or(field IN ('useful', 'funny', 'cool') AND type <> 'long') THEN 'mistyped'
        ELSE 'ok'
    END AS status,
    min(value) FILTER (field = 'review_id') AS review_id,
    min(value) FILTER (field = 'user_id') AS user_id,
    min(value) FILTER (field = 'business_id') AS business_id,
    min(value) FILTER (field = 'stars' AND type IN ('long', 'double'))::DOUBLE AS stars,
    min(value) FILTER (field = 'date') AS date,
    min(value) FILTER (field = 'text') AS text,
    min(value) FILTER (field = 'useful' AND type = 'long')::BIGINT AS useful,
    min(value) FILTER (field = 'funny' AND type = 'long')::BIGINT AS funny,
    min(value) FILTER (field = 'cool' AND type = 'long')::BIGINT AS cool
FROM parsed_lines LEFT JOIN line_fields USING (line_id, dataset)
WHERE dataset = 'review' AND NOT is_blank
GROUP BY line_id, record
