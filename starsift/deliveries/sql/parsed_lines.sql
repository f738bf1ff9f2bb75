-- Every delivered line, with its record if it is one JSON object.
SELECT
    *,
    trim(raw_line, ' ') = '' AS is_blank,
    CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line::JSON END
        AS record
FROM json_lines
